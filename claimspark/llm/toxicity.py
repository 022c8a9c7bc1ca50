"""Toxicity scores from the most similar labelled documents.

Labelled documents are indexed by their TF-IDF vectors. A document's nearest
examples by cosine vote on its score, the nearer the more; they are also its
evidence. All words are terms. So are word beginnings that labelled toxic and clean
documents use significantly differently; these telling terms weigh much more, so
that the other words decide only between texts that are alike in them.

The index keeps, for each term, the examples that have it and their greatest
weight per block of examples. These maxima bound the cosine of every block, so
blocks that can't hold a nearest example are skipped and the result stays exact.
"""

from __future__ import annotations

import math
import os
import pickle
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import documents, read_table
from claimspark.llm.grams import HashedWords, mounted_folder
from claimspark.llm.words import slices, word_index

# Labelled documents that the index is built from, at most. They are the ones
# with the smallest hashes of their ids.
MAX_EXAMPLES = 20_000

# Beginnings with a smaller chi-square statistic could differ by chance among the
# hundreds of thousands tested; the strongest are telling terms.
MIN_CHI_SQUARE = 40.0
MAX_TERMS = 4096
MIN_EXAMPLES = 5

# Lengths of the word beginnings that are terms. Shorter words are terms as a whole.
STEMS = (4, 5, 6)

# Weight of a word as against a telling term of the same frequency.
WORD_WEIGHT = 0.05

# Share of the examples from which on a word is too common to tell texts apart.
COMMON_SHARE = 0.01

# Bytes that separate words: white space and ASCII punctuation.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

NEIGHBOURS = 15
BLOCK = 64

# Blocks of examples that are searched before the others are judged by their bounds.
FIRST_BLOCKS = 4

# Telling terms and their weights, words and their counts.
VECTOR_KINDS = np.int32, np.float32, np.uint64, np.int32

# Votes of the average example that each score starts from.
PRIOR_VOTES = 0.5

LETTERS = re.compile(r"[^\W\d_]+")


def terms(word: str) -> set[str]:
    """Terms of one word; punctuation and digits separate its parts."""
    return {part[:size] for part in LETTERS.findall(word.lower()) for size in STEMS}


def held_out(doc_id="doc_id"):
    """A fifth of the documents, from which no labels are learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def count_terms(examples: DataFrame) -> DataFrame:
    """(term, docs, toxic): examples and toxic examples that have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, toxic, at = Counter(), Counter(), 0
            sizes, numbers, distinct = word_index(batch.column("text"))
            of_word = [terms(word) for word in distinct.to_pylist()]
            for size, label in zip(sizes, batch.column("toxic").to_pylist()):
                present = set().union(*(of_word[number] for number in set(numbers[at : at + size].tolist())))
                at += size
                found.update(present)
                if label:
                    toxic.update(present)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([toxic[term] for term in found], pa.int64())],
                ["term", "docs", "toxic"],
            )

    return examples.select("text", "toxic").mapInArrow(count, "term string, docs long, toxic long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def vocabulary(examples: DataFrame, total: int, toxic: int) -> dict[str, tuple[int, float]]:
    """Number and inverse document frequency of the terms that tell the labels apart."""
    a, rest = F.col("toxic"), F.col("docs") - F.col("toxic")
    spread = F.col("docs") * (total - F.col("docs")) * float(toxic) * float(total - toxic)
    score = total * F.pow(a * float(total - toxic) - rest * float(toxic), 2) / spread
    counted = count_terms(examples).where((F.col("docs") >= MIN_EXAMPLES) & (F.col("docs") < total)).withColumn("score", score)
    best = counted.where(F.col("score") >= MIN_CHI_SQUARE).orderBy(F.desc("score"), "term").limit(MAX_TERMS).collect()
    return {row.term: (number, math.log((1 + total) / (1 + row.docs)) + 1) for number, row in enumerate(best)}


class TellingTerms:
    """TF-IDF weights of the telling terms in texts."""

    def __init__(self, known: dict[str, tuple[int, float]]):
        self.known = known
        # Most words have no known term; one search per batch finds those that may.
        self.pattern = "|".join(term for term in sorted(known) if not any(term[:size] in known for size in range(1, len(term))))

    def of(self, texts: pa.Array) -> Iterator[tuple[list[int], list[float]]]:
        """Telling terms and their weights, for each text."""
        sizes, numbers, distinct = word_index(texts)
        of_word: dict[int, list[str]] = {}
        telling = np.zeros(max(1, len(distinct)), bool)
        if self.known:
            may = np.flatnonzero(pc.match_substring_regex(pc.utf8_lower(distinct), self.pattern).to_numpy(zero_copy_only=False))
            for number, word in zip(may.tolist(), distinct.take(pa.array(may)).to_pylist()):
                of_word[number] = [term for term in terms(word) if term in self.known]
                telling[number] = bool(of_word[number])
        places = np.flatnonzero(telling[numbers]) if len(numbers) else np.zeros(0, int)
        ends = np.searchsorted(places, np.cumsum(sizes))
        start = 0
        for end in ends:
            counts = Counter(term for number in numbers[places[start:end]].tolist() for term in of_word[number])
            start = end
            weights = {self.known[term][0]: (1 + math.log(count)) * self.known[term][1] for term, count in counts.items()}
            order = sorted(weights)
            yield order, [weights[term] for term in order]


def word_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the different words of each text and how often each occurs."""
    words = HashedWords(texts, SEPARATORS)
    for hashes in np.split(words.hashes, np.cumsum(words.sizes)[:-1]):
        yield np.unique(hashes, return_counts=True)


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All places from each start up to its stop, one range after another."""
    sizes = (stops - starts).astype(np.int64)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Inverted index over labelled unit vectors with the greatest weight per term and block."""

    def __init__(self, size: int, examples: list[tuple[int, int, list[int], list[float]]]):
        # Examples with the same first terms stand together, which keeps the maxima of most blocks low.
        examples = sorted((example for example in examples if len(example[2])), key=lambda example: (list(example[2][:20]), example[0] or 0))
        self.ids = [example[0] for example in examples]
        self.labels = np.array([example[1] for example in examples], float)
        self.blocks = -(-len(examples) // BLOCK)
        term, weight = (np.concatenate([np.zeros(0, kind), *(np.asarray(example[at], kind) for example in examples)]) for at, kind in ((2, np.int32), (3, np.float32)))
        owner = np.repeat(np.arange(len(examples), dtype=np.int32), [len(example[2]) for example in examples])
        # Stable, so that the examples of a term stay in order.
        order = np.argsort(term, kind="stable")
        term, self.weight, self.owner = term[order], weight[order], owner[order]
        del weight, owner, order
        # Each cell is the part of a term's list that lies in one block.
        block = self.owner // BLOCK
        begins = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.cell_begins = np.append(begins, len(term)).astype(np.int32)
        self.cell_block = block[begins]
        self.cell_most = np.maximum.reduceat(self.weight, begins) if len(begins) else self.weight
        self.term_cells = np.searchsorted(term[begins], np.arange(size + 1)).astype(np.int32)

    def nearest(self, terms: list[int], weights: list[float], count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The examples of greatest cosine, nearest first, and their cosines; none has cosine 0."""
        terms = np.asarray(terms, np.int64)
        starts, stops = self.term_cells[terms], self.term_cells[terms + 1]
        cells, weight = spans(starts, stops), np.repeat(np.asarray(weights, float), stops - starts)
        block = self.cell_block[cells]
        bounds = np.bincount(block, weight * self.cell_most[cells], self.blocks)
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        # The most promising blocks come first; what they hold rules out most of the others.
        order = np.argsort(-bounds, kind="stable")
        for chosen in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = cosines[-1] - 1e-6 if len(best) == count else 0
            wanted = np.zeros(self.blocks, bool)
            wanted[chosen[(bounds[chosen] > 0) & (bounds[chosen] >= least)]] = True
            part = wanted[block]
            begins, ends = self.cell_begins[cells[part]], self.cell_begins[cells[part] + 1]
            places = spans(begins, ends)
            scores = np.bincount(self.owner[places], np.repeat(weight[part], ends - begins) * self.weight[places], len(self.ids))
            hits = np.flatnonzero(scores)
            best, cosines = np.concatenate([best, hits]), np.concatenate([cosines, scores[hits]])
            top = np.lexsort((best, -cosines))[:count]
            best, cosines = best[top], cosines[top]
        return best, cosines


class ToxicityModel:
    """Scores texts by the votes of their nearest labelled examples.

    ``examples`` have an id, a label, telling terms and weights, and words and counts.
    """

    def __init__(self, known: dict[str, tuple[int, float]], examples: list[tuple]):
        self.telling = TellingTerms(known)
        words = np.concatenate([np.zeros(0, np.uint64), *(example[4] for example in examples)])
        words.sort()
        begins = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        words, docs = words[begins], np.diff(begins, append=len(words))
        # With few examples, no word is common.
        rarity = np.log(np.maximum(1, COMMON_SHARE * len(examples)) / docs)
        rare = (rarity > 0) | (len(examples) * COMMON_SHARE <= 1)
        self.words, self.rarity = words[rare], (WORD_WEIGHT * np.maximum(rarity[rare], 0.1)).astype(np.float32)
        self.index = ExampleIndex(len(known) + len(self.words), [(doc_id, label, *self.vector(*rest)) for doc_id, label, *rest in examples])
        self.base = (sum(example[1] for example in examples) + 1) / (len(examples) + 2)

    def vector(self, terms: list[int], weights: list[float], words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector of a text over the telling terms and the words that examples have."""
        at = np.searchsorted(self.words, words)
        held = at < len(self.words)
        held[held] = self.words[at[held]] == words[held]
        at = at[held]
        terms = np.concatenate([np.asarray(terms, np.int64), at + len(self.telling.known)])
        weights = np.concatenate([np.asarray(weights, float), (1 + np.log(counts[held])) * self.rarity[at]])
        return terms.astype(np.int32), (weights / max(np.sqrt(weights @ weights), 1e-30)).astype(np.float32)

    def score(self, texts: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Score from 0 to 1 and ids of the nearest examples, for each text.

        A text that shares no word with any example has none, and the score of an average example.
        """
        for telling, words in zip(self.telling.of(texts), word_counts(texts)):
            near, cosines = self.index.nearest(*self.vector(*telling, *words))
            votes = 1 / (1.1 - np.minimum(cosines, 1))
            yield float((votes @ self.index.labels[near] + PRIOR_VOTES * self.base) / (votes.sum() + PRIOR_VOTES)), [self.index.ids[i] for i in near]


def stored_model(path: str) -> ToxicityModel:
    """A model that ``fit`` has stored.

    Each task reads it anew, since workers that kept it would have less memory for later stages.
    """
    with open(path, "rb") as file:
        return pickle.load(file)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> str:
    """Index at most ``max_examples`` labelled documents; returns the file in the shared folder that holds the model.

    Labels come from ``labels`` (doc_id, toxic) outside the held-out fifth; rows
    without a doc_id or label are left out, and of repeated ones the highest
    counts. Without any examples every score is one half.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    known = vocabulary(examples, total, toxic) if 0 < toxic < total else {}
    telling = TellingTerms(known)
    names = ["doc_id", "toxic", "terms", "weights", "words", "counts"]

    def vectorized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = list(zip(*((*found, *words) for found, words in zip(telling.of(batch.column("text")), word_counts(batch.column("text"))))))
            packed = [pa.array([np.asarray(values, kind).tobytes() for values in column], pa.binary()) for column, kind in zip(columns, VECTOR_KINDS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *packed], names)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of all examples, whose number is bounded, make one index."""
        rows = [row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names))]
        model = ToxicityModel(known, [(*row[:2], *(np.frombuffer(column, kind) for column, kind in zip(row[2:], VECTOR_KINDS))) for row in rows])
        os.makedirs(folder, exist_ok=True)
        path = f"{folder}/{uuid.uuid4().hex}.model"
        with open(path, "wb") as file:
            pickle.dump(model, file)
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    folder = mounted_folder(docs.sparkSession, "toxicity_models")
    rows = examples.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(vectorized, "doc_id long, toxic int, terms binary, weights binary, words binary, counts binary")
    found = rows.repartition(1).mapInArrow(indexed, "path string").collect()
    return found[0].path


def toxicity_scores(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, score, evidence) of every row by the stored model, from its text alone (NULL: empty)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = stored_model(model)
        for batch in slices(batches):
            found = list(scorer.score(batch.column("text")))
            columns = [pa.array([row[0] for row in found], pa.float64()), pa.array([row[1] for row in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, evidence array<long>")


def drop_toxic(docs: DataFrame, model: str, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = stored_model(model)
        for batch in slices(batches):
            keep = pa.array([score < limit for score, _ in scorer.score(batch.column("text"))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("row").filter(keep)], ["row"])

    return docs.select("text", F.struct("*").alias("row")).mapInArrow(clean, f"row {docs.schema.simpleString()}").select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction for every document, and whether labels were held out from it."""
    docs = documents(spark, tables_dir)
    scores = toxicity_scores(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
