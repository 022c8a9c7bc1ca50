"""Word probabilities from a smoothed two-word model of the corpus.

The probability of a word after another is interpolated modified Kneser-Ney:
counts of pairs are discounted by 1, 2 or 3 and more, and what that frees goes
to how many different words a word follows, then evenly to all words, an unknown
one included. Counts come from all training texts and are stored as sorted
arrays of hashes, which the scoring tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import documents
from claimspark.llm.grams import HashedWords, StoredTable, count_sequences, groups, joined, last_word, new_table, splits_for, summed, unpacked, values
from claimspark.llm.words import mix, slices

# Hashes of the start and the end of a text.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

# Text bytes that are scored at once.
SCORED_BYTES = 4 << 20

# About each word: how often it is followed by any, by how many different ones,
# by how many of them once and twice, and how many different words it follows.
WORD_COLUMNS = ("total", "kinds", "once", "twice", "before")


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens per text, their hashes, and those of the tokens before them. Every text ends with END."""
    words = HashedWords(texts)
    sizes = words.sizes + 1
    tokens = np.full(sizes.sum(), END)
    tokens[np.arange(len(words.hashes)) + words.owner] = words.hashes
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)[: len(tokens)]
    before[(np.cumsum(sizes) - sizes)] = START
    return sizes, tokens, before


def discounts(counts: list[int]) -> tuple[float, float, float]:
    """Discounts of the counts 1, 2 and above, from how many things were counted 1 to 4 times."""
    one, two, three, four = counts
    if min(counts) > 0:
        share = one / (one + 2 * two)
        found = 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three
        if all(0 < value < limit for limit, value in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


def discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *by])[np.minimum(counts, 3)]


@dataclass(frozen=True)
class WordPairModel:
    """Counts of the training texts and what follows from them for the whole corpus."""

    pairs: StoredTable
    words: StoredTable
    tokens: int
    known: int
    texts: int
    pair_kinds: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_kinds: tuple[int, int, int]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, known tokens, and log10 probability by single words and by the model, of each text."""
        sizes, tokens, before = token_hashes(texts)
        words, number = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        total, kinds, once, twice, follows = self.words.of_keys(words)
        here, prior = number[: len(tokens)], number[len(tokens) :]
        count = np.where(words == END, self.texts, total)
        plain = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.known + 1)))
        spare = np.dot(self.word_kinds, self.word_discounts) / self.pair_kinds if self.pair_kinds else 1.0
        single = discounted(follows, self.word_discounts) / max(1, self.pair_kinds) + spare / (self.known + 1)
        one, two, more = self.pair_discounts
        rest = np.where(total > 0, (one * once + two * twice + more * (kinds - once - twice)) / np.maximum(total, 1), 1.0)
        (pairs,) = self.pairs.find(before, joined(before, tokens))
        chance = discounted(pairs, self.pair_discounts) / np.maximum(total, 1)[prior] + rest[prior] * single[here]
        begins = np.cumsum(sizes) - sizes
        return sizes, *(np.add.reduceat(column, begins) for column in ((count > 0)[here].astype(np.int64), plain[here], np.log10(chance)))


def train(texts: DataFrame) -> WordPairModel:
    """Count all words and pairs of neighbours in the ``text`` column (NULL: empty)."""
    spark, splits = texts.sparkSession, splits_for(texts)
    pairs, words = new_table(spark, "word_pairs", splits, ["counts"]), new_table(spark, "word_totals", splits, WORD_COLUMNS)

    def neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, tokens, before = token_hashes(batch.column("text"))
        return before, joined(before, tokens)

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store the pairs of one group and pass on what they tell about each word."""
        keys, contexts, counts = unpacked(table)
        pairs.write(table.column("group")[0].as_py(), keys, counts.astype(np.min_scalar_type(counts.max())))
        none = np.zeros(len(keys), np.int64)
        about_context = counts, none + 1, (counts == 1).astype(np.int64), (counts == 2).astype(np.int64), none
        about_word = none, none, none, none, none + 1
        found, columns, _ = summed(np.concatenate([contexts, last_word(contexts, keys)]), *(np.concatenate(both) for both in zip(about_context, about_word)))
        group = groups(mix(found), found, splits)
        rows = []
        for number in np.unique(group):
            chosen = group == number
            rows.append({"group": int(number), "keys": found[chosen].tobytes(), "times": [0] * 4} | {name: column[chosen].tobytes() for name, column in zip(WORD_COLUMNS, columns)})
        rows[0]["times"] = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        return pa.Table.from_pylist(rows, schema=partial)

    def store_words(table: pa.Table) -> pa.Table:
        """Store the words of one group and sum up what the whole model needs."""
        found, columns, _ = summed(values(table, "keys", np.uint64), *(values(table, name, np.int64) for name in WORD_COLUMNS))
        words.write(table.column("group")[0].as_py(), found, *columns)
        total, _, _, _, before = columns
        times = np.sum(table.column("times").to_pylist(), axis=0)
        follows = np.bincount(np.minimum(before, 5), minlength=6)
        numbers = [total.sum(), (before > 0).sum(), total[found == START].sum(), before.sum(), follows[3:].sum(), *times, *follows[1:5]]
        return pa.table({"numbers": pa.array([[int(number) for number in numbers]], pa.list_(pa.int64()))})

    partial = pa.schema([("group", pa.int64()), ("keys", pa.binary()), *((name, pa.binary()) for name in WORD_COLUMNS), ("times", pa.list_(pa.int64()))])
    counted = count_sequences(texts.select("text"), neighbours, splits)
    about = counted.groupBy("group").applyInArrow(store_pairs, f"group long, keys binary, {', '.join(f'{name} binary' for name in WORD_COLUMNS)}, times array<long>")
    sums = about.groupBy("group").applyInArrow(store_words, "numbers array<long>")
    total = sums.agg(*[F.coalesce(F.sum(F.col("numbers")[at]), F.lit(0)) for at in range(13)]).first()
    tokens, known, starts, kinds, often = total[:5]
    return WordPairModel(pairs, words, tokens, known, starts, kinds, discounts(total[5:9]), discounts(total[9:13]), (total[9], total[10], often))


def scored(docs: DataFrame, model: WordPairModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row; the end of a text is a token too.

    Both scores are log10 probabilities of the whole text: ``base_score`` of its
    words one by one, with half a count added to each, and ``score`` of the model.
    """
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SCORED_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, model.score(batch.column("text")))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that a fifth of them is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = documents(spark, tables_dir)
    model = train(docs.where(~held_out))
    found = scored(docs, model)
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", perplexity.alias("perplexity"))
