"""Tokenize documents and pack them into training sequences of fixed length.

Pieces are packed best-fit decreasing: from the longest to the shortest, each
goes into the open sequence with the least room that still takes it. A segment
tree over the remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from claimspark.llm.frames import checkpoint, documents
from claimspark.llm.words import slices, word_index
from claimspark.session import store

CAPACITY = 4096

# Written after each document.
END_ID = 1

VOCABULARY = "word_bpe_49k.json"

# Pieces packed together by one task. Each such group leaves about one sequence
# partly filled, among thousands.
GROUP_ROWS = 8192

# Text bytes tokenized at once, and words whose ids a task remembers.
TEXT_BYTES = 6 << 20
KNOWN_WORDS = 400_000

# Letters that lower-casing and Unicode composition treat one by one.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """Ids of single words by a tokenizer that drops white space.

    Such a tokenizer never joins text across white space, so the ids of a text
    are those of its words. Plain words go straight to the tokenizer's model,
    which is several times as fast; all others take its full path.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(code) for code in range(0xC0, 0x100) if PLAIN_WORD.fullmatch(chr(code))]
        self.bytes = {ord(letter): level.pre_tokenize_str(letter)[0][0] for letter in letters}
        self.known: dict[str, bytes] = {}
        probe = "ProbeÉtéñandoß"
        self.direct = self.by_model(probe) == self.in_full(probe)
        self.marks = {mark: self.in_full(mark) for mark in ".,"}
        self.direct = self.direct and all(self.in_full(probe + mark) == self.in_full(probe) + ids for mark, ids in self.marks.items())

    def in_full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def by_model(self, word: str) -> bytes:
        return np.array([token.id for token in self.model.tokenize(word.lower().translate(self.bytes))], np.uint32).tobytes()

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, marks, plain, found = self.known, self.marks, PLAIN_WORD.fullmatch, []
        for word in words:
            mark = marks.get(word[-1:]) if self.direct else None
            core = word[:-1] if mark else word
            ids = known.get(core)
            if ids is None:
                if self.direct and plain(core):
                    ids = self.by_model(core)
                else:
                    core, mark = word, None
                    ids = known.get(word) or self.in_full(word)
                known[core] = ids
            elif mark and not plain(core):
                mark, ids = None, known.get(word) or self.in_full(word)
                known[word] = ids
            found.append(ids + mark if mark else ids)
        return found


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens in pieces.

    A document is its text's ids and ``end_id``. One of over ``capacity`` tokens
    is cut after every ``capacity``. ``ids`` holds little-endian 32-bit numbers.
    A NULL text counts as empty and gives one piece with the end mark alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(definition)
        for batch in slices(batches, limit=TEXT_BYTES):
            counts, numbers, distinct = word_index(batch.column("text"))
            ids = words.ids(distinct.to_pylist()) + [np.uint32(end_id).tobytes()]
            flat = np.frombuffer(b"".join(ids), np.uint32)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            first = np.cumsum(sizes) - sizes
            numbers = np.insert(numbers.astype(np.int64), np.cumsum(counts), len(ids) - 1)
            lengths = sizes[numbers]
            upto = np.cumsum(lengths)
            tokens = flat[np.repeat(first[numbers] - upto + lengths, lengths) + np.arange(upto[-1])]
            ends = upto[np.cumsum(counts + 1) - 1]
            total = np.diff(ends, prepend=0)
            cuts = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), cuts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            length = np.minimum(capacity, total[row] - piece * capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(tokens.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), binary.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, given from the longest to the shortest."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)  # open sequences by room left, added up towards the root
    by_room: dict[int, list[int]] = {}
    sequences, offsets, opened = [], [], 0
    for length in lengths:
        if length > capacity:
            raise ValueError(f"a piece of {length} does not fit into {capacity}")
        node = leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node *= 2
                    node += not tree[node]
        if node > 1:
            room = node - leaves
            sequence = by_room[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            room, sequence, opened = capacity, opened, opened + 1
        sequences.append(sequence)
        offsets.append(capacity - room)
        by_room.setdefault(room - length, []).append(sequence)
        node = leaves + room - length
        while node:
            tree[node] += 1
            node >>= 1
    return sequences, offsets


def pack(pieces: DataFrame, rows: int, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to pieces with doc_id, piece and length.

    ``rows`` is the number of pieces. They are dealt by hash into groups of about
    ``group_rows``, each packed by one task, so packing scales with the corpus
    while sequences stay as full as in one large packing but for about one per
    group. All columns of ``pieces`` are kept; a task holds those of its group,
    so they should be short.
    """
    groups = max(1, math.ceil(rows / group_rows))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    dealt = dealt.withColumn("offset", F.lit(0).cast("long"))

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, offsets = best_fit(group.column("length").to_pylist(), capacity)
        number = group.column("sequence_id")[0].as_py() << 32
        at = group.schema.get_field_index
        group = group.set_column(at("sequence_id"), "sequence_id", pa.array(np.array(sequences, np.int64) + number))
        return group.set_column(at("offset"), "offset", pa.array(offsets, pa.int64()))

    return dealt.groupBy(F.col("sequence_id").alias("group")).applyInArrow(packed, dealt.schema)


def read_definition(vocabulary: str | None = None) -> str:
    """A tokenizer file; by default the one with word ends in TOKENIZER_DIR."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training sequences: every piece of every row with its ids, sequence and offset.

    The pieces are stored with a number each. Only numbers and lengths are packed,
    and the ids are joined to them afterwards.
    """
    numbered = token_pieces(docs, read_definition(vocabulary)).withColumn("number", F.monotonically_increasing_id())
    pieces = store(numbered, "token_pieces")
    places = pack(pieces.select("number", "doc_id", "piece", "length"), pieces.count())
    return pieces.join(places.select("number", "sequence_id", "offset"), "number").drop("number")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(documents(spark, tables_dir), read_definition())
    pieces = checkpoint(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces, pieces.count())
