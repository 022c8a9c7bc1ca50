"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has a bit set where over half of its shingle
hashes do. Fingerprints at most ``radius`` bits apart are linked. Cut into
radius + 1 blocks of bits, two such fingerprints agree in one whole block, so
only those with an equal block are compared (in a large corpus, with two), 64 at a time: bit i of 64
fingerprints lies in one machine word (a bit plane), and carry-save counters add
up 64 distances with a few bitwise operations per plane. A word whose distances
all exceed the radius is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.components import components
from claimspark.llm.frames import broadcast_if_small, checkpoint, documents, row_key
from claimspark.llm.words import parts, slices

# Words per shingle and greatest distance in bits of linked fingerprints.
SHINGLE_WORDS = 4
RADIUS = 4

# The seed of Spark's own xxhash64.
HASH_SEED = 42

# Fingerprints of one block value that one task compares with each other.
CELL_ROWS = 4096

# Rows gathered, and pairs of a fingerprint and a word of 64 compared, at once.
GATHERED_ROWS = 1 << 15
UNITS = 1 << 15

FULL = np.uint64(2**64 - 1)


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text as a signed 64-bit number.

    A long text is hashed in parts; the last words of one begin the next.
    """
    digest = xxhash.xxh64_digest
    held: list[bytes] = []
    ones, count = np.zeros(64, np.int64), 0
    for part in parts(text.encode("utf-8", "surrogatepass").lower()):
        words = held + part.split()
        held = words[max(0, len(words) - width + 1) :]
        if len(words) < width:
            continue
        joined = b" ".join(words)
        starts, ends, at = [], [], 0
        for word in words:
            starts.append(at)
            at += len(word) + 1
            ends.append(at - 1)
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
        count += len(bits)
    if not count:
        return int.from_bytes(digest(b" ".join(held), HASH_SEED), "big", signed=True) if held else 0
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, digest, fingerprint) of every row; a text without words has fingerprint 0.

    The digest tells the texts of rows with the same doc_id apart.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(text or "", width) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(prints, pa.int64())], ["doc_id", "digest", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(hashed, "doc_id long, digest long, fingerprint long")


def bit_planes(blocks: np.ndarray) -> np.ndarray:
    """Turn rows of 64 fingerprints into 64 planes with one word per row."""
    planes = np.empty((64, len(blocks)), np.uint64)
    for at in range(0, len(blocks), 1024):
        part = np.ascontiguousarray(blocks[at : at + 1024])
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
        packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
        planes[:, at : at + 1024] = np.ascontiguousarray(packed).view(np.uint64)[:, :, 0].T
    return planes


def within_radius(planes: np.ndarray, block: np.ndarray, query: np.ndarray, live: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the lanes ``live`` of each block lie within the radius of its query.

    The counters start so that they overflow when a distance passes the radius.
    Returns the numbers of the queries with such lanes, and the lanes.
    """
    unit = np.flatnonzero(live)
    block, query, live = block[unit], query[unit], live[unit]
    levels = max(1, radius.bit_length())
    start = 2**levels - 1 - radius
    counters = [np.full(len(unit), FULL if start >> level & 1 else 0, np.uint64) for level in range(levels)]
    one = np.uint64(1)
    for plane in range(0, 64, 2):
        first = planes[plane, block] ^ (np.uint64(0) - ((query >> np.uint64(plane)) & one))
        second = planes[plane + 1, block] ^ (np.uint64(0) - ((query >> np.uint64(plane + 1)) & one))
        half = counters[0] ^ first
        carry = (counters[0] & first) | (half & second)
        counters[0] = half ^ second
        for level in range(1, levels):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        live = live & ~carry
        if plane % 8 == 6:
            going = np.flatnonzero(live)
            if len(going) < len(live):
                unit, block, query, live = unit[going], block[going], query[going], live[going]
                counters = [counter[going] for counter in counters]
            if not len(unit):
                break
    return unit, live


def unite(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked items the smallest item of their group as root, in place."""
    while True:
        one, other = root[one], root[other]
        apart = one != other
        if not apart.any():
            return
        one, other = one[apart], other[apart]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(above := root[root], root):
            root[:] = above


def group_cells(cell: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Root of each fingerprint among those linked within its cell (``cell`` is sorted)."""
    count = len(cell)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.append(starts, count))
    start = np.repeat(starts, sizes)
    place = np.arange(count) - start
    words = (sizes + 63) // 64
    first_block = np.repeat(np.cumsum(words) - words, sizes)
    own_block = first_block + place // 64
    blocks = np.zeros((int(words.sum()), 64), np.uint64)
    blocks[own_block, place % 64] = prints
    planes = bit_planes(blocks)
    root = np.arange(count)
    # Each fingerprint meets the blocks of its cell up to its own.
    upto = np.cumsum(place // 64 + 1)
    at = 0
    while at < count:
        done = upto[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(upto, done + UNITS, "right")))
        meets = place[at:stop] // 64 + 1
        item = np.repeat(np.arange(at, stop), meets)
        block = np.arange(upto[stop - 1] - done) - np.repeat(upto[at:stop] - meets - done, meets) + first_block[item]
        earlier = (np.uint64(1) << (place[item] % 64).astype(np.uint64)) - np.uint64(1)
        unit, lanes = within_radius(planes, block, prints[item], np.where(block < own_block[item], FULL, earlier), radius)
        if len(unit):
            row, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            item, block = item[unit[row]], block[unit[row]]
            unite(root, item, start[item] + (block - first_block[item]) * 64 + lane)
        at = stop
    return root


def pieces(value, bits: int, count: int):
    """The lowest ``bits`` bits of a column cut into ``count`` blocks: their numbers and values."""
    edges = [bits * i // count for i in range(count + 1)]
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, low).bitwiseAND((1 << min(63, high - low)) - 1).alias("bits"))
                for i, (low, high) in enumerate(zip(edges, edges[1:]))
            ]
        )
    )


def crowded(rows: DataFrame) -> DataFrame:
    """(cell, count) of the cells with more fingerprints than one task should compare."""
    return checkpoint(rows.groupBy("cell").count().where(F.col("count") > CELL_ROWS))


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b), a > b, that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` holds distinct fingerprints. Those that agree in a block share a
    cell. Where a cell is crowded, its fingerprints must also agree in one of
    radius + 1 blocks of their other bits, so that each meets about as many
    others in a large corpus as in a small one.

    Within a cell, linked fingerprints are tied to one of them, which keeps them
    connected without a row per pair. A cell that stays crowded, since very many
    texts are alike, is cut into parts, and each two parts meet in a cell of
    their own, so that no task holds more than two.
    """
    count = radius + 1
    rows = prints.select("fingerprint", pieces(F.col("fingerprint"), 64, count)).select("fingerprint", "block", F.xxhash64("block", "bits").alias("cell"))
    full = broadcast_if_small(crowded(rows).select("cell"))
    # Turned to the right until the shared block is on top, a fingerprint has its other bits below.
    turn = F.element_at(F.array(*[F.lit(64 * (i + 1) // count) for i in range(count)]), F.col("block") + 1)
    turned = F.call_function("shiftrightunsigned", "fingerprint", turn).bitwiseOR(F.call_function("shiftleft", "fingerprint", 64 - turn))
    again = (
        rows.join(full, "cell", "left_semi")
        .select("fingerprint", "cell", turned.alias("turned"))
        .select("fingerprint", "cell", pieces(F.col("turned"), 64 - 64 // count, count))
        .select("fingerprint", F.xxhash64("cell", "block", "bits").alias("cell"))
    )
    large = broadcast_if_small(crowded(again))
    shares = F.coalesce(F.ceil(F.col("count") / CELL_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    cells = (
        rows.join(full, "cell", "left_anti")
        .select("fingerprint", "cell")
        .union(again)
        .join(large, "cell", "left")
        .select("fingerprint", "cell", shares.alias("parts"))
        .select("fingerprint", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(cell: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
            root = group_cells(cell, held, radius)
            tied = np.flatnonzero(root != np.arange(len(root)))
            one, other = held[tied].view(np.int64), held[root[tied]].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["a", "b"])

        for batch in batches:
            cell = np.concatenate([cell, batch.column("cell").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if len(cell) >= GATHERED_ROWS:
                whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
                if whole:
                    yield found(cell[:whole], held[:whole])
                    cell, held = cell[whole:], held[whole:]
        if len(cell):
            yield found(cell, held)

    return cells.repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(compare, "a long, b long").where("a != b")


def grouped(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """(doc_id, digest, fingerprint, root, component_id) of every row; each group has a root of its own."""
    prints = checkpoint(fingerprints(docs, width))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = prints.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")
    return found.select("doc_id", "digest", "fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    component_id is the smallest doc_id reachable over links, the row's own
    included; it is NULL only if no document of the group has a doc_id. Equal
    texts, repeated rows, NULL and empty texts take part like all others.
    """
    return grouped(docs, width, radius).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group, that with the smallest doc_id, all columns kept.

    Rows that repeat a doc_id with unlike texts are in different groups, so each
    of them may stay. Rows without a doc_id all stay.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.col("digest"))
    candidates = grouped(docs, width, radius).where("doc_id = component_id OR doc_id IS NULL")
    first = candidates.groupBy("root", nameless.alias("nameless")).agg(F.min(row_key()).alias("key"), F.min("digest").alias("digest"))
    number = F.row_number().over(Window.partitionBy("key", "digest").orderBy("text"))
    return (
        docs.select(row_key().alias("key"), F.xxhash64("text").alias("digest"), "doc_id", "text", F.struct("*").alias("row"))
        .join(first.select("key", "digest"), ["key", "digest"], "left_semi")
        .withColumn("number", number)
        .where("number = 1 OR doc_id IS NULL")
        .select("row.*")
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and group of near duplicates of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
