"""Order-independent document fingerprints that can be updated and compared.

A text is a multiset of paragraphs, cut further after each sentence. Each hashes
to a wide vector of bits, and the fingerprint is the sum of these vectors modulo
2**16. Equal multisets have equal sums in any order, and a paragraph is put in
or taken out by adding or subtracting its vector. Read as sums of +1 and -1, the
vectors of unrelated paragraphs are nearly orthogonal, so fingerprints also tell
how much of their contents two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.frames import documents, row_key

# 64-bit hashes per paragraph; a fingerprint has 64 coordinates for each.
WORDS = 2

# The lowest bit, and the lowest 16 bits, of both halves of a 64-bit number.
PAIR = (1 << 32) | 1
HALVES = 0xFFFF * PAIR

# Ends of paragraphs and sentences; nothing of the text is left out.
PARAGRAPH_END = r"(?<=\n)|(?<=[.!?])(?= )"

# Documents put in order together, on average, and how many of these blocks there are at most.
BLOCK_ROWS = 2048
MAX_BLOCKS = 4096


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, sums): the fingerprint of each text; rows with equal keys hold the same text and give one row.

    ``sums`` holds the number of paragraphs, then the coordinates, four to a
    number. Coordinate i of a hash counts the paragraphs whose hash has bit i.
    Bits i and i + 32 are added up as one number, whose halves can't overflow,
    since a text has fewer than 2**31 paragraphs. An empty text has none.
    """
    parts = texts.select(*keys, F.posexplode(F.split(F.coalesce("text", F.lit("")), PARAGRAPH_END)).alias("place", "part"))
    # A text that ends with a paragraph leaves an empty part behind it.
    real = F.col("part") != ""
    hashed = parts.select(*keys, "place", real.alias("real"), *[F.when(real, F.xxhash64("part", F.lit(seed))).otherwise(0).alias(f"hash{seed}") for seed in range(WORDS)])
    counts = [F.expr(f"sum(shiftrightunsigned(hash{seed}, {bit}) & {PAIR})").alias(f"bits{seed}_{bit}") for seed in range(WORDS) for bit in range(32)]
    # A text that comes several times has as many first paragraphs.
    summed = hashed.groupBy(*keys).agg(F.count_if(F.col("place") == 0).alias("times"), F.count_if("real").alias("count"), *counts)
    packed = [
        f"(bits{seed}_{bit} div times & {HALVES}) | shiftleft(bits{seed}_{bit + 1} div times & {HALVES}, 16)" for seed in range(WORDS) for bit in range(0, 32, 2)
    ]
    return summed.select(*keys, F.expr(f"array(count div times & 65535, {', '.join(packed)})").alias("sums"))


def combined(one: str, other: str, sign: int = 1) -> Column:
    """Fingerprint of both multisets together, or with sign -1 of the first without the second."""

    def lanes(shift: int) -> str:
        a, b = (f"(shiftrightunsigned({side}, {shift}) & {HALVES})" for side in ("a", "b"))
        return f"shiftleft({f'{a} + {b}' if sign > 0 else f'{a} + {PAIR << 16} - {b}'} & {HALVES}, {shift})"

    return F.expr(f"zip_with({one}, {other}, (a, b) -> ({lanes(0)}) | ({lanes(16)}))")


def likeness(one: str, other: str) -> Column:
    """Estimated share of common paragraphs, from 0 (none) to 1 (equal fingerprints)."""

    def coordinates(number: str, sums: str) -> list[str]:
        # Ones minus zeros of each bit, read as a signed number.
        return [f"CAST((2 * (shiftrightunsigned({number}, {shift}) & 65535) - {sums}[0] + 32768 & 65535) - 32768 AS double)" for shift in range(0, 64, 16)]

    def total(term: str) -> Column:
        terms = " + ".join(term.format(a=a, b=b) for a, b in zip(coordinates("x", one), coordinates("y", other)))
        rest = f"slice({{}}, 2, {16 * WORDS})"
        return F.expr(f"aggregate(zip_with({rest.format(one)}, {rest.format(other)}, (x, y) -> {terms}), 0D, (total, term) -> total + term)")

    shared, squares = total("2 * {a} * {b}"), total("{a} * {a} + {b} * {b}")
    return F.when(F.expr(f"{one} = {other}"), 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(F.try_divide(shared, squares), F.lit(0.0))))


def as_text(sums: str) -> Column:
    """The fingerprint in hexadecimal, 16 digits for each number."""
    return F.expr("lower(concat(" + ", ".join(f"lpad(hex({sums}[{at}]), 16, '0')" for at in range(16 * WORDS + 1)) + "))")


def block_ends(docs: DataFrame) -> list[int]:
    """The greatest doc_id of each block of neighbours: about even blocks, however unevenly the ids are spread."""
    rows = docs.count()
    blocks = min(MAX_BLOCKS, 1 + rows // BLOCK_ROWS)
    # Each of these quantiles is the id of a row, so it is the last of its block.
    found = docs.select(row_key().alias("key")).agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)] or [1.0], 10 * blocks), F.max("key")).first()
    return sorted({*found[0], found[1]}) if rows else [0]


def in_blocks(docs: DataFrame, ends: list[int]) -> DataFrame:
    """Add key, block and sent: each row goes to its block, and the first row of a block also to the one before it.

    Rows are ordered by descending doc_id, so the first row of a block has its
    greatest id. It follows the last row of the block above, where ``sent`` marks
    its copy. The first row of all follows the last.
    """
    bounds = F.lit(ends)
    steps = F.lit([1 << bit for bit in reversed(range(len(ends).bit_length()))])
    # Binary search for the number of ends below the key.
    search = F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= len(ends)) & (F.get(bounds, at + step - 1) < F.col("key")), at + step).otherwise(at))
    placed = docs.withColumn("key", row_key()).withColumn("own", search)
    own = F.struct(F.col("own").alias("block"), F.lit(0).alias("sent"))
    above = F.struct(((F.col("own") + 1) % len(ends)).alias("block"), F.lit(1).alias("sent"))
    return placed.select("*", F.inline(F.when(F.get(bounds, "own") == F.col("key"), F.array(own, above)).otherwise(F.array(own)))).drop("own")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare them."""
    return compared_with_edits(documents(spark, tables_dir))


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and their likeness.

    The edit replaces the second half of a text (NULL: empty) by the start of the
    next one, by descending doc_id; the first follows the last. Rows without a
    doc_id come last. Both fingerprints, the digest of the edited text, and the
    likeness of the document to its edit and to the next document are returned.

    Texts are moved once, to the block of their neighbours. All that follows keeps
    to these blocks, and each text is hashed once.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("block").orderBy("sent", F.desc("key"), "text")
    placed = in_blocks(rows, block_ends(rows)).select("*", F.lead("text").over(order).alias("next_text"), F.row_number().over(order).alias("row"))
    size = F.char_length("text")
    replaced = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced))
    pairs = placed.select("block", "row", "sent", "doc_id", size.cast("long").alias("n_chars"), "text", F.when(F.col("sent") == 0, edited).alias("edited"))
    keys = ["block", "row", "sent", "doc_id", "n_chars", "edited_sha256"]
    versions = F.array(*[F.struct(F.lit(name).alias("version"), F.col(name).alias("text")) for name in ("text", "edited")])
    sums = fingerprints(pairs.select(*keys[:-1], F.sha2("edited", 256).alias("edited_sha256"), F.inline(versions)), [*keys, "version"])
    both = sums.groupBy(*keys).agg(*[F.max(F.when(F.col("version") == name, F.col("sums"))).alias(name) for name in ("text", "edited")])
    compared = both.select("*", F.lead("text").over(Window.partitionBy("block").orderBy("row")).alias("next_text")).where("sent = 0")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("text").alias("fingerprint"),
        as_text("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"),
        likeness("text", "next_text").alias("near_next"),
    )
