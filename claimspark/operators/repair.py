"""Mistyped provider numbers: which valid NPI an invalid one most likely stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions.keys import npi_check_digit_ok
from claimspark.session import checkpoint

# What a provider reports beside its number.
IDENTITY = ["provider_name", "provider_specialty", "provider_state"]

NPI_DIGITS = 10


def _shortened(npi: Column) -> Column:
    """The texts left when one character of ``npi`` is taken out."""
    return F.transform(F.sequence(F.lit(1), F.char_length(npi)), lambda at: F.concat(F.substring(npi, F.lit(1), at - 1), F.substring(npi, at + 1, F.char_length(npi))))


def _is_one_slip(typed: Column, meant: Column) -> Column:
    """One character replaced, left out or added, or two neighbours swapped."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.lit(NPI_DIGITS - 1)),
        lambda at: F.concat(F.substring(meant, F.lit(1), at - 1), F.substring(meant, at + 1, F.lit(1)), F.substring(meant, at, F.lit(1)), F.substring(meant, at + 2, F.lit(NPI_DIGITS))) == typed,
    )
    return (F.levenshtein(typed, meant) == 1) | swapped


def npi_repairs(staged: DataFrame) -> DataFrame:
    """Each invalid NPI with a name, specialty and state, and the valid one it most likely means.

    Candidates are valid NPIs reported with the same name, specialty and state
    (letter case aside; NULL matches nothing) that one slip turns into the
    invalid one. An empty NPI may stand for any of that identity.
    ``repaired_npi`` is set only where there is exactly one candidate.

    Two numbers one slip apart share a text from which one character was taken
    out, so they meet by an equality join on such texts. An identity shared by
    very many providers therefore never pairs all of them.
    """
    payment = F.col("total_services") * F.col("avg_medicare_payment")
    reported = checkpoint(
        staged.groupBy("provider_npi", *IDENTITY)
        .agg(F.count(F.lit(1)).alias("claim_rows"), F.sum(payment).cast("decimal(38,2)").alias("total_payment"))
        .withColumn("_valid", npi_check_digit_ok("provider_npi"))
        .withColumns({f"_{name}": F.lower(name) for name in IDENTITY})
    )
    identity = [f"_{name}" for name in IDENTITY]
    invalid = reported.where(~F.col("_valid"))
    valid = reported.where("_valid").select(F.col("provider_npi").alias("candidate"), *identity).distinct()

    npi, length = F.col("provider_npi"), F.char_length("provider_npi")
    near = F.when(length == NPI_DIGITS - 1, F.array(npi)).when(length.between(NPI_DIGITS, NPI_DIGITS + 1), _shortened(npi))
    typed = invalid.select("provider_npi", *identity).distinct().select("*", F.explode(near).alias("_shared"))
    meant = valid.select("*", F.explode(F.concat(F.array("candidate"), _shortened(F.col("candidate")))).alias("_shared"))
    slips = typed.join(meant, [*identity, "_shared"]).where(_is_one_slip(npi, F.col("candidate"))).select("provider_npi", *identity, "candidate").distinct()

    counted = [F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("_only")]
    found = slips.groupBy("provider_npi", *identity).agg(*counted).unionByName(valid.groupBy(*identity).agg(*counted).withColumn("provider_npi", F.lit("")))
    return invalid.join(found, ["provider_npi", *identity], "left").select(
        "provider_npi",
        *IDENTITY,
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("repaired_npi"),
        "claim_rows",
        "total_payment",
    )


def with_repaired_npis(staged: DataFrame, repairs: DataFrame) -> DataFrame:
    """Staged rows with every repaired NPI in place of the mistyped one; columns as before."""
    keys = ["provider_npi", *IDENTITY]
    known = repairs.where(F.col("repaired_npi").isNotNull()).select(*keys, "repaired_npi")
    npi = F.coalesce("repaired_npi", "provider_npi").alias("provider_npi")
    return staged.join(known, keys, "left").select(*[npi if name == "provider_npi" else name for name in staged.columns])
