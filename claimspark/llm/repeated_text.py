"""Remove passages that already occur earlier in the corpus.

Every window of ``window`` consecutive words that also starts earlier (in a
document with a smaller id, or before in the same one) loses its words. Most
windows are unique, so short pieces are looked at first: only where a piece of
one length is repeated is the text extended to twice that length, until the
windows themselves are compared.

Not every short piece is counted. Each window stands for the one with the
smallest hash among its pieces. Equal windows choose the same piece, so a window
whose piece occurs once is unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.frames import documents
from claimspark.llm.words import WordSpans, mix, parts, slices

WINDOW_WORDS = 20

# Words of the first pieces; doubled up to the window.
FIRST_WORDS = 5

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs(hashes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, salt, np.uint64)
    for at in range(length):
        total = total * FACTOR + hashes[at : at + count]
    return mix(total)


def window_starts(words: WordSpans, window: int) -> np.ndarray:
    """First words of all windows that lie within one text."""
    starts = np.arange(max(0, len(words.first) - window + 1))
    return starts[words.begins[words.owner[starts] + 1] - starts >= window]


def chosen_pieces(hashes: np.ndarray, starts: np.ndarray, length: int, window: int) -> np.ndarray:
    """First word of the piece with the smallest hash (the first such) in each window."""
    pieces = runs(hashes, length)
    if not len(starts):
        return starts
    within = np.lib.stride_tricks.sliding_window_view(pieces, window - length + 1)
    return starts + within.argmin(axis=1)[starts]


def surviving(words: WordSpans, hashes: np.ndarray, repeated: pa.Array, length: int, window: int) -> np.ndarray:
    """Windows whose chosen piece of the given length is among their text's repeated ones."""
    starts = window_starts(words, window)
    pieces = runs(hashes, length)[chosen_pieces(hashes, starts, length, window)]
    owner = pc.list_parent_indices(repeated).to_numpy(zero_copy_only=False).astype(np.uint64)
    known = np.unique(repeated.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + owner * FACTOR)
    return starts[np.isin(pieces + words.owner[starts].astype(np.uint64) * FACTOR, known)]


def repeated_pieces(texts: DataFrame, length: int, window: int, before: int | None) -> DataFrame:
    """(doc_id, pieces): hashes of each document's chosen pieces that occur more than once in the corpus.

    ``texts`` has doc_id and text and, after the first level, the pieces of
    length ``before`` that are repeated; other windows are passed over.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = WordSpans(batch.column("text"))
            hashes = words.hashes()
            starts = surviving(words, hashes, batch.column("pieces"), before, window) if before else window_starts(words, window)
            places = np.unique(chosen_pieces(hashes, starts, length, window))
            found, owner = runs(hashes, length)[places], words.owner[places]
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]) if len(found) else found)
            times = np.diff(np.append(first, len(found)))
            columns = [batch.column("doc_id").take(pa.array(owner[first])), pa.array(found[first].view(np.int64)), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "times"])

    rows = texts.mapInArrow(pieces, "doc_id long, piece long, times long")
    repeated = rows.groupBy("piece").agg(F.sum("times").alias("times")).where("times > 1").select("piece")
    return rows.select("doc_id", "piece").join(repeated, "piece").groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))


def repeated_ranges(texts: DataFrame, length: int, window: int) -> DataFrame:
    """(doc_id, ranges): runs of words covered by windows that also start earlier.

    A range has its first word in the upper half and its end in the lower half.

    Within a task only the first of equal windows goes on to the comparison over
    the whole corpus; the others are known to be repeated. A passage that very
    many documents share thus sends one row per batch of texts.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            words = WordSpans(batch.column("text"))
            hashes = words.hashes()
            starts = surviving(words, hashes, batch.column("pieces"), length, window)
            high, low = runs(hashes, window)[starts].view(np.int64), (runs(hashes, window, 1)[starts] >> np.uint64(33)).astype(np.int64)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            owner = words.owner[starts]
            place = starts - words.begins[owner]
            order = np.lexsort((place, ids[owner], low, high))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
            earliest = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
            later = np.zeros(len(order), bool)
            later[order] = (ids[owner[order]] != ids[owner[earliest]]) | (place[order] != place[earliest])
            # Repeated windows that follow each other become one range of words.
            known = np.flatnonzero(later)
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(starts[known]) > 1) | (np.diff(owner[known]) > 0)])) if len(known) else known
            first, last = known[begins], known[np.append(begins[1:], len(known)) - 1] if len(known) else known
            fresh = np.flatnonzero(~later)
            rows = np.concatenate([first, fresh])
            # Ranges need no comparison: they hold their words in place of the hash, and a
            # negative place that spreads them evenly.
            spread = mix(ids[owner[first]].view(np.uint64) * FACTOR + place[first].astype(np.uint64))
            places = low << 32 | place
            places[first] = (spread | np.uint64(1 << 63)).view(np.int64)
            high[first] = place[first] << 32 | place[last] + window
            columns = [pa.array(high[rows]), pa.array(places[rows]), pa.array(ids[owner[rows]])]
            yield pa.RecordBatch.from_arrays(columns, ["high", "place", "doc_id"])

    # The upper half of a window's place is the rest of its hash, the lower half its first word.
    # Dealt out by that half before the window takes it as a column, rows are shuffled without it.
    rest = F.shiftright("place", 32)
    rows = texts.mapInArrow(windows, "high long, place long, doc_id long").repartition("high", rest)
    same = Window.partitionBy("high", rest)
    found = rows.withColumn("rank", F.rank().over(same.orderBy("doc_id", "place"))).where("place < 0 OR rank > 1")
    start = F.col("place").bitwiseAND(2**32 - 1)
    found = found.select("doc_id", F.when(F.col("place") < 0, F.col("high")).otherwise(F.shiftleft(start, 32) + start + window).alias("range"))
    return found.groupBy("doc_id").agg(F.collect_list("range").alias("ranges"))


def without_ranges(text: bytes, ranges: list[int] | None) -> tuple[bytes, int, int]:
    """The words outside the ranges, joined by single spaces, and the numbers of all words and of those removed."""
    places = np.array(ranges or [], np.int64)
    starts, ends = places >> 32, places & 0xFFFFFFFF
    change = np.zeros(int(ends.max(initial=0)) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    covered = np.cumsum(change) > 0
    left, total, removed = [], 0, 0
    for part in parts(text):
        words = part.split()
        gone = covered[total : total + len(words)]
        total += len(words)
        if gone.any():
            removed += int(gone.sum())
            words = [words[at] for at in np.flatnonzero(~gone)] + words[len(gone) :]
        if words:
            left.append(b" ".join(words))
    return b" ".join(left), total, removed


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS) -> DataFrame:
    """(doc_id, kept, n_words, n_removed): the words of each text that are left, joined by single spaces.

    ``doc_id`` orders the documents and identifies them: of rows that share one,
    none counts as earlier at the same place. Rows without a doc_id keep all
    their words and are not compared. NULL and blank texts have no words.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id IS NOT NULL")
    texts, before, length = named, None, first
    while length < window:
        found = repeated_pieces(texts, length, window, before)
        texts, before, length = named.join(found, "doc_id"), length, 2 * length
    ranges = repeated_ranges(texts, before, window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = [without_ranges((text or "").encode("utf-8", "surrogatepass"), found) for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist())]
            kept, total, removed = zip(*results)
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_words", "n_removed"])

    # Every join takes the same rows of ``named``, so their texts are shuffled once.
    nameless = docs.where("doc_id IS NULL").withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    return named.join(ranges, "doc_id", "left").union(nameless).mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of what is left."""
    result = without_repeats(documents(spark, tables_dir))
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
