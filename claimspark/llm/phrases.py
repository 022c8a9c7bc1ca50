"""Phrases whose words occur together far more often than apart, per language.

Words are counted first, then pairs of frequent words. The counts of two
overlapping pairs bound the count and score of the three words they form. So only
those triples are counted that could still reach the best phrases, or that could
show a good pair to be part of a longer phrase. The bar starts at the score of a
pair well below the wanted rank and is lowered until enough phrases are above it;
nothing below the bar can then change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.llm.frames import checkpoint, documents
from claimspark.llm.grams import HashedWords, StoredTable, count_sequences, groups, joined, last_word, new_table, splits_for, unpacked
from claimspark.llm.words import mix, slices

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"

# Occurrences of a phrase, at least.
MIN_COUNT = 10

# A phrase is part of a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 50

# Scores are in millionths.
UNIT = 1_000_000

# The first bar is the score of the pair at this multiple of the wanted rank; each lower bar goes so many times deeper.
DEEPER = 2

FOUND = "lang long, key long, words array<long>, a long, l1 long, r1 long, l2 long, r2 long, inside array<long>"


def language_words(batch: pa.RecordBatch) -> tuple[HashedWords, np.ndarray, np.ndarray]:
    """Words of a batch, their language, and hashes that differ between languages."""
    words = HashedWords(batch.column("text"), SPACES, BREAKS)
    language = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)[words.owner]
    return words, language, mix(words.hashes ^ language)


def found_rows(**columns: np.ndarray | list) -> pa.Table:
    return pa.table({name: pa.array(column.view(np.int64) if isinstance(column, np.ndarray) else column) for name, column in columns.items()})


class PhraseCounts:
    """Counts of frequent words and pairs, and of the triples that they admit.

    ``texts`` has a text and its language as a number. Everything but the result
    is kept in tables that tasks map into memory.
    """

    def __init__(self, texts: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT):
        self.texts, self.min_count, self.covered_percent = texts, min_count, covered_percent
        self.splits = splits_for(texts)
        self.words = new_table(texts.sparkSession, "phrase_words", self.splits, ["counts", "language"])
        self.pairs = new_table(texts.sparkSession, "phrase_pairs", self.splits, ["counts", "first"])

    def count_words(self) -> DataFrame:
        """(lang, n): occurrences of all words of each language. Stores the frequent words."""
        table, least = self.words, self.min_count

        def store(rows: pa.Table) -> pa.Table:
            keys, languages, counts = unpacked(rows)
            often = counts >= least
            table.write(rows.column("group")[0].as_py(), keys[often], counts[often], languages[often].view(np.int64))
            each, number = np.unique(languages, return_inverse=True)
            return found_rows(lang=each, n=np.bincount(number, counts).astype(np.int64))

        counted = count_sequences(self.texts, lambda batch: language_words(batch)[1:], self.splits, by_key=True)
        return checkpoint(counted.groupBy("group").applyInArrow(store, "lang long, n long").groupBy("lang").agg(F.sum("n").alias("n")))

    def count_pairs(self) -> DataFrame:
        """Frequent pairs of neighbours with the counts of their words. Stores them too."""
        words, pairs, least = self.words, self.pairs, self.min_count

        def neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            text, _, hashes = language_words(batch)
            often = words.of_keys(hashes)[0] > 0
            at = np.flatnonzero(text.linked[1:] & often[1:] & often[:-1]) + 1
            return hashes[at - 1], joined(hashes[at - 1], hashes[at])

        def store(rows: pa.Table) -> pa.Table:
            keys, first, counts = unpacked(rows)
            often = counts >= least
            keys, first, counts = keys[often], first[often], counts[often]
            pairs.write(rows.column("group")[0].as_py(), keys, counts, first.view(np.int64))
            second = last_word(first, keys)
            (left, language), (right, _) = words.of_keys(first), words.of_keys(second)
            both = np.stack([first, second], axis=1).view(np.int64).tolist()
            none = pa.nulls(len(keys), pa.int64())
            return found_rows(lang=language, key=keys, words=pa.array(both, pa.list_(pa.int64())), a=counts, l1=left, r1=right, l2=none, r2=none, inside=pa.nulls(len(keys), pa.list_(pa.int64())))

        return checkpoint(with_score(count_sequences(self.texts, neighbours, self.splits, by_key=True).groupBy("group").applyInArrow(store, FOUND)))

    def count_triples(self, bars: dict[int, int]) -> DataFrame:
        """Frequent triples that may score at least the bar of their language, or hold most occurrences of a pair that does."""
        words, pairs, least, percent = self.words, self.pairs, self.min_count, self.covered_percent
        languages = np.array(sorted(bars), np.int64)
        limits = np.array([bars[language] for language in languages.tolist()], float) * (1 - 1e-9) / UNIT

        def admitted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            text, language, hashes = language_words(batch)
            single = words.of_keys(hashes)[0]
            at = np.flatnonzero(text.linked[1:] & (single[1:] > 0) & (single[:-1] > 0)) + 1
            keys, counts = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.int64)
            keys[at] = joined(hashes[at - 1], hashes[at])
            counts[at] = pairs.of_keys(keys[at])[0]
            at = np.flatnonzero((counts[2:] > 0) & (counts[1:-1] > 0)) + 2
            x, y, z, xy, yz = (column.astype(float) for column in (single[at - 2], single[at - 1], single[at], counts[at - 1], counts[at]))
            most = np.minimum(xy, yz)
            limit = limits[np.searchsorted(languages, language[at].view(np.int64))]
            reaches = np.minimum(most * most / (x * yz), most * most / (xy * z)) >= limit
            covers = (xy * xy / (x * y) >= limit) & (100 * most >= percent * xy) | (yz * yz / (y * z) >= limit) & (100 * most >= percent * yz)
            at = at[reaches | covers]
            return keys[at - 1], joined(keys[at - 1], hashes[at])

        def frequent(rows: pa.Table) -> pa.Table:
            keys, xy, counts = unpacked(rows)
            often = counts >= least
            keys, xy, counts = keys[often], xy[often], counts[often]
            xy_count, x = pairs.of_keys(xy)
            x = x.view(np.uint64)
            y, z = last_word(x, xy), last_word(xy, keys)
            yz = joined(y, z)
            yz_count, (x_count, language), (z_count, _) = pairs.of_keys(yz)[0], words.of_keys(x), words.of_keys(z)
            inside = [
                [pair for pair, count in ((first, first_count), (second, second_count)) if 100 * a >= percent * count]
                for first, first_count, second, second_count, a in zip(xy.view(np.int64).tolist(), xy_count.tolist(), yz.view(np.int64).tolist(), yz_count.tolist(), counts.tolist())
            ]
            all_words = pa.array(np.stack([x, y, z], axis=1).view(np.int64).tolist(), pa.list_(pa.int64()))
            return found_rows(lang=language, key=keys, words=all_words, a=counts, l1=x_count, r1=yz_count, l2=xy_count, r2=z_count, inside=pa.array(inside, pa.list_(pa.int64())))

        return checkpoint(with_score(count_sequences(self.texts, admitted, self.splits, by_key=True).groupBy("group").applyInArrow(frequent, FOUND)))

    def spell(self, wanted: DataFrame) -> DataFrame:
        """(key, word): the text of each of the words ``wanted`` (key)."""
        splits = self.splits
        table = new_table(wanted.sparkSession, "phrase_spelling", splits, ["wanted"])

        def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(groups(mix(keys), keys, splits).astype(np.int64)), batch.column("key")], ["group", "key"])

        def store(rows: pa.Table) -> pa.Table:
            keys = np.unique(rows.column("key").to_numpy().view(np.uint64))
            table.write(rows.column("group")[0].as_py(), keys, np.ones(len(keys), np.int8))
            return pa.table({"size": [len(keys)]})

        def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                text, _, hashes = language_words(batch)
                places = np.flatnonzero(table.of_keys(hashes)[0])
                keys, first = np.unique(hashes[places], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([text.text(at) for at in places[first]], pa.string())], ["key", "word"])

        wanted.select("key").mapInArrow(grouped, "group long, key long").groupBy("group").applyInArrow(store, "size long").agg(F.sum("size")).collect()
        return self.texts.mapInArrow(spelled, "key long, word string").groupBy("key").agg(F.min("word").alias("word"))


def with_score(found: DataFrame) -> DataFrame:
    """Add l, r and score of the cut that scores lowest, the first of equal ones. Exact beyond 64 bits."""
    wide = lambda name: f"CAST({name} AS decimal(19, 0))"
    cut = lambda k: f"({UNIT} * {wide('a')} * {wide('a')}) div ({wide(f'l{k}')} * {wide(f'r{k}')})"
    scored = found.withColumn("score1", F.expr(cut(1))).withColumn("score2", F.expr(cut(2)))
    second = F.coalesce(F.col("score2") < F.col("score1"), F.lit(False))
    chosen = [F.when(second, F.col(f"{name}2")).otherwise(F.col(f"{name}1")).alias(name) for name in ("l", "r", "score")]
    return scored.select("lang", "key", "words", "a", *chosen, "inside")


def score_at(scored: DataFrame, rank: int) -> dict[int, int]:
    """Score at the given rank of each language; 0 where fewer phrases have a score."""
    # A language has at most a million and one different scores.
    counted = scored.groupBy("lang", "score").agg(F.count("*").alias("count"))
    upto = counted.withColumn("upto", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    found = upto.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("upto") >= rank, F.col("score"))), F.lit(0)).alias("score"))
    return {row.lang: row.score for row in found.collect()}


def above(scored: DataFrame, bars: dict[int, int]) -> Column:
    """Whether a phrase scores at least the bar of its language."""
    return F.col("score") >= F.create_map(*[F.lit(value) for bar in bars.items() for value in bar])[F.col("lang")]


def best_phrases(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words of each language.

    A phrase stays within ``BREAKS``. It occurs ``a`` times; its score compares
    that with the counts ``l`` and ``r`` of its two parts, at the cut where it is
    lowest. Phrases that mostly occur inside a longer frequent one are left out.
    ``n`` counts all words of the language; rows without one are ``und``. The
    number of languages should be small, since each has a bar of its own.
    """
    language = F.coalesce("lang", F.lit("und"))
    languages = docs.select(language.alias("name")).distinct().select("name", F.xxhash64("name").alias("lang"))
    counts = PhraseCounts(docs.select("text", F.xxhash64(language).alias("language")), min_count, covered_percent)
    totals, pairs, depth = counts.count_words(), counts.count_pairs(), top * DEEPER
    bars = score_at(pairs, depth)
    if not bars:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    while True:
        triples = counts.count_triples(bars)
        covered = triples.select(F.explode("inside").alias("key")).distinct()
        alive = pairs.where(above(pairs, bars)).join(covered, "key", "left_anti").unionByName(triples.where(above(triples, bars)))
        alive = checkpoint(alive.select("lang", "words", "a", "l", "r", "score"))
        enough = {row.lang for row in alive.groupBy("lang").count().where(F.col("count") >= top).collect()}
        if all(language in enough or bar == 0 for language, bar in bars.items()):
            break
        depth *= DEEPER
        bars = {language: bars[language] if language in enough else score for language, score in score_at(pairs, depth).items()}
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # All phrases that tie with the last one stay until their texts are known.
    alive = checkpoint(alive.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top).withColumn("id", F.monotonically_increasing_id()))
    parts = alive.select("id", F.posexplode("words").alias("place", "key"))
    spelled = parts.join(counts.spell(parts.select("key").distinct()), "key")
    texts = spelled.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts")).select("id", F.array_join("parts.word", " ").alias("phrase"))
    ranked = alive.drop("rank").join(texts, "id").withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).where(F.col("rank") <= top)
    named = ranked.join(totals, "lang").join(languages, "lang")
    return named.select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return best_phrases(documents(spark, tables_dir))
