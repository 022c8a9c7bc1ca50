"""Who a provider is judged against: specialty histories, practice profiles, hospital case mix
and what drives a specialty's spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.ratios import safe_ratio
from claimspark.session import checkpoint

# Similarities this close to the greatest one tie with it.
TIE_WITHIN = 1e-9


def _value(name: str):
    """Text without surrounding spaces; NULL when nothing is left."""
    return F.nullif(F.trim(F.col(name)), F.lit(""))


def specialty_history(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Specialties and states reported per NPI and year by claims and registry, marking changes.

    A year is compared with the latest earlier one that reported any value.
    Repeated reports collapse in the map-side part of the aggregation, so a
    provider with very many rows sends only its distinct values.
    """
    claims = staged.select(
        F.col("provider_npi").alias("npi"), F.col("claim_year").alias("year"), F.col("provider_specialty").alias("specialty"), F.col("provider_state").alias("state")
    )
    declared = registry.select("npi", F.col("registry_year").alias("year"), F.col("provider_type").alias("specialty"), F.col("provider_state").alias("state"))
    reports = claims.unionByName(declared).select(
        _value("npi").alias("provider_npi"), F.col("year").cast("int").alias("report_year"), _value("specialty").alias("specialty"), F.upper(_value("state")).alias("state")
    )
    years = reports.where(F.col("provider_npi").isNotNull()).groupBy("provider_npi", "report_year")
    found = years.agg(F.array_sort(F.collect_set("specialty")).alias("specialties"), F.array_sort(F.collect_set("state")).alias("states"))
    earlier = Window.partitionBy("provider_npi").orderBy("report_year").rowsBetween(Window.unboundedPreceding, -1)

    def previous(name: str):
        return F.last(F.when(F.size(name) > 0, F.col(name)), ignorenulls=True).over(earlier)

    def changed(name: str, before: str):
        return F.coalesce((F.size(name) > 0) & (F.col(name) != F.col(before)), F.lit(False))

    return found.select("*", previous("specialties").alias("previous_specialties"), previous("states").alias("_states")).select(
        "provider_npi",
        "report_year",
        "specialties",
        "states",
        "previous_specialties",
        changed("specialties", "previous_specialties").alias("specialty_changed"),
        changed("states", "_states").alias("state_changed"),
    )


def _padded(name: str, digits: int):
    """A code of up to ``digits`` digits with its lost leading zeros; other text unchanged."""
    return F.when(F.col(name).rlike(rf"^[0-9]{{1,{digits}}}\z"), F.lpad(name, digits, "0")).otherwise(F.col(name))


def hospital_benchmarks(staged: DataFrame) -> DataFrame:
    """Each hospital-year's Medicare payment against the national means for its diagnosis groups.

    Rows are summed per hospital, diagnosis group and year first; national means and
    hospital totals both come from those sums.
    """
    payment = F.col("total_discharges") * F.col("avg_medicare_payment")
    sums = staged.groupBy(_padded("provider_ccn", 6).alias("provider_ccn"), _padded("drg_code", 3).alias("drg_code"), "claim_year").agg(
        F.sum("total_discharges").alias("discharges"), F.sum(payment).cast("decimal(38,2)").alias("payment")
    )

    def mean(*keys: str):
        return sums.groupBy(*keys).agg((F.sum("payment").cast("double") / F.sum("discharges")).alias(f"_mean_{keys[0]}"))

    hospitals = sums.join(mean("drg_code", "claim_year"), ["drg_code", "claim_year"]).groupBy("provider_ccn", "claim_year")
    totals = hospitals.agg(
        F.sum("discharges").cast("bigint").alias("discharges"),
        F.count(F.lit(1)).alias("diagnosis_groups"),
        F.sum("payment").cast("decimal(38,2)").alias("total_payment"),
        F.sum(F.col("discharges") * F.col("_mean_drg_code")).alias("expected_payment"),
    )
    return totals.join(mean("claim_year"), "claim_year").select(
        "provider_ccn",
        "claim_year",
        "discharges",
        "diagnosis_groups",
        "total_payment",
        "expected_payment",
        safe_ratio(F.col("total_payment"), F.col("expected_payment")).alias("payment_index"),
        safe_ratio(F.col("expected_payment") / F.col("discharges"), F.col("_mean_claim_year")).alias("case_mix_index"),
    )


def growth_drivers(staged: DataFrame) -> DataFrame:
    """Yearly change of each specialty's payments, split into volume, price, new and dropped codes.

    Every specialty-code-year sum counts once for its own year and once as the year
    before the next, so both years meet in one aggregation instead of a self-join.
    """
    paid = F.col("total_services") * F.col("avg_medicare_payment")
    sums = staged.groupBy("provider_specialty", "hcpcs_code", "claim_year").agg(
        F.sum("total_services").alias("services"), F.sum(paid).cast("decimal(38,2)").alias("payment")
    )
    sides = F.array(*[F.struct((F.col("claim_year") + later).alias("year"), F.lit(later).alias("before")) for later in (0, 1)])
    placed = sums.select("provider_specialty", "hcpcs_code", "claim_year", "services", "payment", F.inline(sides))
    years = sums.select("claim_year").distinct()
    both = years.join(years.select((F.col("claim_year") + 1).alias("claim_year")), "claim_year", "left_semi").select(F.col("claim_year").alias("year"))

    def side(name: str, before: int):
        return F.max(F.when(F.col("before") == before, F.col(name)))

    codes = placed.join(both, "year", "left_semi").groupBy("provider_specialty", "year", "hcpcs_code").agg(
        side("services", 1).alias("s0"), side("payment", 1).alias("t0"), side("services", 0).alias("s1"), side("payment", 0).alias("t1")
    )

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")

    old_price = F.col("t0").cast("double") / F.col("s0")
    price = F.col("t1").cast("double") / F.col("s1") - old_price
    return codes.groupBy("provider_specialty", F.col("year").alias("claim_year")).agg(
        total(F.col("t0")).alias("previous_payment"),
        total(F.col("t1")).alias("current_payment"),
        F.coalesce(F.sum((F.col("s1") - F.col("s0")) * old_price), F.lit(0.0)).alias("volume_effect"),
        F.coalesce(F.sum(price * F.col("s1")), F.lit(0.0)).alias("price_effect"),
        total(F.when(F.col("s0").isNull(), F.col("t1"))).alias("new_procedures"),
        total(F.when(F.col("s1").isNull(), -F.col("t0"))).alias("dropped_procedures"),
    )


def practice_match(profiles: DataFrame, providers: DataFrame) -> DataFrame:
    """The specialty whose procedures each provider's own most resemble (cosine of service counts).

    ``profiles`` has provider_npi, hcpcs_code and services; ``providers`` has one row
    per provider_npi with its specialty or NULL. The specialty profiles are one row
    per code, holding that code's services by specialty, so a provider's codes meet
    them in a join by code and leave it as one partial sum per provider and specialty.
    Sums of products are exact: taking a provider out of its own specialty's profile
    leaves exactly zero when it is alone there.
    """
    services = F.col("services").cast("decimal(18,0)")
    profiles = profiles.select("provider_npi", "hcpcs_code", services.alias("services"))
    by_specialty = (
        profiles.join(providers.where(F.col("specialty").isNotNull()), "provider_npi")
        .groupBy(F.col("specialty").alias("other"), "hcpcs_code")
        .agg(F.sum("services").cast("decimal(18,0)").alias("of_all"))
    )
    lengths = by_specialty.groupBy("other").agg(F.sum(F.col("of_all") * F.col("of_all")).alias("_other_square"))
    per_code = by_specialty.groupBy("hcpcs_code").agg(F.collect_list(F.struct("other", "of_all")).alias("_others"))
    shared = profiles.join(per_code, "hcpcs_code").select("provider_npi", "services", F.inline("_others"))
    dots = shared.groupBy("provider_npi", "other").agg(F.sum(F.col("services") * F.col("of_all")).alias("_dot"))
    own = profiles.groupBy("provider_npi").agg(F.sum(F.col("services") * F.col("services")).alias("_square"))
    peers = providers.where(F.col("specialty").isNotNull()).groupBy(F.col("specialty").alias("_shared")).agg((F.count(F.lit(1)) > 1).alias("has_peers"))
    known = providers.join(own, "provider_npi").join(peers, F.col("specialty") == F.col("_shared"), "left").drop("_shared")

    is_own = F.col("other").eqNullSafe(F.col("specialty"))
    dot = F.when(is_own, F.col("_dot") - F.col("_square")).otherwise(F.col("_dot"))
    rest = F.when(is_own, F.col("_other_square") - 2 * F.col("_dot") + F.col("_square")).otherwise(F.col("_other_square"))
    cosine = F.when(rest > 0, dot.cast("double") / (F.sqrt(F.col("_square").cast("double")) * F.sqrt(rest.cast("double")))).otherwise(F.lit(0.0))
    compared = dots.join(lengths, "other").join(known.select("provider_npi", "specialty", "_square"), "provider_npi")
    # One entry per specialty: a short list for any provider.
    found = compared.select("provider_npi", "other", cosine.alias("likeness"), is_own.alias("is_own")).groupBy("provider_npi").agg(
        F.max("likeness").alias("greatest"),
        F.max(F.when(F.col("is_own"), F.col("likeness"))).alias("own"),
        F.collect_list(F.struct("other", "likeness")).alias("all"),
    )
    ties = F.transform(F.filter("all", lambda e: e["likeness"] >= F.col("greatest") - TIE_WITHIN), lambda e: e["other"])
    closest = F.when(F.col("greatest") > 0, F.when(F.array_contains(ties, F.col("specialty")), F.col("specialty")).otherwise(F.array_min(ties)))
    return known.join(found, "provider_npi", "left").select(
        "provider_npi",
        "specialty",
        F.when(F.col("has_peers"), F.coalesce("own", F.lit(0.0))).alias("own_similarity"),
        closest.alias("closest_specialty"),
        F.when(F.col("greatest") > 0, F.col("greatest")).alias("closest_similarity"),
        F.coalesce(closest != F.col("specialty"), F.lit(False)).alias("is_mismatch"),
    )


def overuse(staged: DataFrame) -> DataFrame:
    """What each provider's services beyond its peers' rate per patient cost, per specialty and year.

    Peers are the other providers of the specialty that bill the same code in the
    year. Rows are summed per provider and code first, so a large provider or a
    common code sends few rows to the join.
    """
    keys = ["provider_npi", "provider_specialty", "claim_year"]
    sums = staged.where((F.col("total_beneficiaries") > 0) & F.col("provider_specialty").isNotNull()).groupBy(*keys, "hcpcs_code").agg(
        F.sum("total_services").alias("services"),
        F.sum("total_beneficiaries").alias("patients"),
        F.sum(F.col("total_services") * F.col("avg_medicare_payment")).cast("decimal(38,2)").alias("payment"),
    )
    sums = checkpoint(sums)
    group = ["provider_specialty", "claim_year", "hcpcs_code"]
    everyone = sums.groupBy(*group).agg(F.sum("services").alias("_services"), F.sum("patients").alias("_patients"), F.count(F.lit(1)).alias("_providers"))
    rate = (F.col("_services") - F.col("services")).cast("double") / (F.col("_patients") - F.col("patients"))
    compared = sums.join(everyone, group).withColumn("expected", F.when(F.col("_providers") > 1, F.col("patients") * rate))

    def where_compared(column, kind: str):
        return F.coalesce(F.sum(F.when(F.col("expected").isNotNull(), column)), F.lit(0)).cast(kind)

    return compared.groupBy(*keys).agg(
        where_compared(F.col("services"), "bigint").alias("services"),
        where_compared(F.col("expected"), "double").alias("expected_services"),
        where_compared((F.col("services") - F.col("expected")) * F.col("payment").cast("double") / F.col("services"), "double").alias("excess_payment"),
        where_compared(F.col("payment"), "decimal(38,2)").alias("compared_payment"),
        F.sum("payment").cast("decimal(38,2)").alias("total_payment"),
    )
