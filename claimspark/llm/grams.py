"""Counts of word sequences, kept as sorted arrays of 64-bit hashes.

Tasks count the sequences of a few million words at a time and send packed
arrays to groups, each a range of hashes. A group adds the counts up and stores
its sequences as sorted arrays in the shared folder. Later tasks map these files
into memory, so all workers of a machine share one copy and none loads a table.

A sequence is known by the hash of all words but the last, its context, and that
of the last. The folder must be mounted under the same path on every machine.
Two different sequences share a hash with a probability of about 1 in 2**64.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.words import mix, slices
from claimspark.session import new_build_id, table_path

# Bytes hashed at once, however long a text is.
BLOCK = 1 << 20

# Sequences whose counts a task adds up before it sends them on.
COMBINED = 3_000_000

# Text bytes per split of the hashes; a split has one group for each class of contexts.
SPLIT_BYTES = 200_000_000
CLASSES = 8

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)
_POWERS, _UNDONE = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(BLOCK, base, np.uint64)])) for base in (_BASE, _UNDO))
_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


def _marked(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


class HashedWords:
    """Words of a batch of texts: hashes, with A-Z in lower case or not, places and neighbours.

    Words end at the bytes of ``spaces`` and ``breaks``. ``owner`` is the number
    of a word's text, ``first`` and ``last`` its place in ``data``. ``linked``
    tells whether the word before belongs to the same text with no break between.
    """

    def __init__(self, texts: pa.Array, spaces: bytes = b" \t\n\x0b\x0c\r", breaks: bytes = b"", lower: bool = True):
        column = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        self.offsets = offsets
        bytes_values = _LOWER_VALUES if lower else _VALUES
        inside, breaking = ~_marked(spaces + breaks), _marked(breaks)
        found: list[list[np.ndarray]] = [[], [], [], [], [], []]
        open_word, total, seen = False, 0, 0
        for at in range(0, len(self.data), BLOCK):
            part = self.data[at : at + BLOCK]
            word = inside[part]
            before = np.concatenate([[open_word], word[:-1]])
            starts, ends = word & ~before, before & ~word
            edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(part))] - at
            starts[edges], ends[edges] = word[edges], before[edges]
            starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
            # Sums of the bytes before each place, every byte times a power that grows with its place.
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(bytes_values[part] * _POWERS[: len(part)], out=sums[1:])
            sums = sums * np.uint64(pow(_BASE, at, 2**64)) + np.uint64(total)
            crossed = np.cumsum(breaking[part])[starts] + seen if breaks else np.zeros(len(starts), np.int64)
            parts = starts + at, ends + at, sums[starts], sums[ends], _UNDONE[starts] * np.uint64(pow(_UNDO, at, 2**64)), crossed
            for column_parts, values in zip(found, parts):
                column_parts.append(values)
            open_word, total, seen = bool(word[-1]), int(sums[-1]), seen + int(breaking[part].sum())
        if open_word:
            found[1].append(np.array([len(self.data)]))
            found[3].append(np.array([total], np.uint64))
        kinds = np.int64, np.int64, np.uint64, np.uint64, np.uint64, np.int64
        self.first, self.last, begun, done, scale, crossed = (np.concatenate([np.zeros(0, kind), *parts]) for kind, parts in zip(kinds, found))
        self.hashes = mix((done - begun) * scale)
        self.sizes = np.diff(np.searchsorted(self.first, offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.linked = np.zeros(len(self.first), bool)
        self.linked[1:] = (self.owner[1:] == self.owner[:-1]) & (crossed[1:] == crossed[:-1])

    def bytes_in(self, weights: np.ndarray) -> np.ndarray:
        """Sum over each text of the weights of its bytes."""
        sums = np.zeros(len(self.sizes), np.int64)
        for at in range(0, len(self.data), BLOCK):
            part = weights[self.data[at : at + BLOCK]]
            begin, end = np.clip(self.offsets[:-1] - at, 0, len(part)), np.clip(self.offsets[1:] - at, 0, len(part))
            upto = np.concatenate([[0], np.cumsum(part)])
            sums += upto[end] - upto[begin]
        return sums

    def text(self, number: int) -> str:
        """The word itself, A-Z in lower case."""
        return self.data[self.first[number] : self.last[number]].tobytes().lower().decode("utf-8", "surrogatepass")


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a sequence from those of its context and its last word."""
    return word + mix(context * np.uint64(0xD6E8FEB86659FD93))


def last_word(context: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Hash of a sequence's last word."""
    return sequence - mix(context * np.uint64(0xD6E8FEB86659FD93))


def groups(context: np.ndarray, key: np.ndarray, splits: int) -> np.ndarray:
    """Group of each sequence. A context has as many groups as there are splits, so a frequent one fills none."""
    place = (key >> np.uint64(32)) * np.uint64(splits) >> np.uint64(32)
    return ((context >> np.uint64(61)) * np.uint64(splits) + place).astype(np.uint32)


def splits_for(texts: DataFrame) -> int:
    """Splits that keep the groups of a table's sequences at an even size."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return 1 + size // SPLIT_BYTES


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct keys in order, the sums of their columns, and one place of each."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], [np.add.reduceat(column[order], begins) if len(begins) else column[:0] for column in columns], order[begins]


PACKED = "group long, contexts binary, runs binary, keys binary, counts binary"


def packed(parts: Iterable[tuple[np.ndarray, np.ndarray]], splits: int, by_key: bool = False) -> Iterator[pa.RecordBatch]:
    """Count (context, key) arrays and pack them by group, each context once.

    With ``by_key`` the group follows from the key alone; then tables of these
    groups can be searched without a context.
    """

    def batch(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, keys = (np.concatenate(column) for column in zip(*held))
        keys, (counts,), place = summed(keys, np.ones(len(keys), np.uint32))
        contexts = contexts[place]
        order = np.argsort(contexts)
        group = groups(mix(keys) if by_key else contexts, keys, splits)
        order = order[np.argsort(group[order], kind="stable")]
        contexts, keys, counts, group = contexts[order], keys[order], counts[order].astype(np.uint32), group[order]
        runs = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (group[1:] != group[:-1])]))
        lengths = np.diff(runs, append=len(keys)).astype(np.uint32)
        begins = np.flatnonzero(np.diff(group, prepend=group[0] + 1))
        rows: list[list] = [group[begins].astype(np.int64), [], [], [], []]
        for start, stop in zip(begins, [*begins[1:], len(keys)]):
            run, end = np.searchsorted(runs, [start, stop])
            for column, values in zip(rows[1:], (contexts[runs[run:end]], lengths[run:end], keys[start:stop], counts[start:stop])):
                column.append(values.tobytes())
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), *(pa.array(column, pa.binary()) for column in rows[1:])], ["group", "contexts", "runs", "keys", "counts"])

    held, size = [], 0
    for contexts, keys in parts:
        for at in range(0, len(keys), COMBINED):
            held.append((contexts[at : at + COMBINED], keys[at : at + COMBINED]))
            size += len(held[-1][1])
            if size >= COMBINED:
                yield batch(held)
                held, size = [], 0
    if size:
        yield batch(held)


def values(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """All numbers of a column of packed arrays."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sequences of one group in order: keys, contexts and counts."""
    contexts = np.repeat(values(table, "contexts", np.uint64), values(table, "runs", np.uint32))
    keys, (counts,), place = summed(values(table, "keys", np.uint64), values(table, "counts", np.uint32).astype(np.int64))
    return keys, contexts[place], counts


@lru_cache(maxsize=10_000)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


@dataclass(frozen=True)
class StoredTable:
    """Sorted hashes and columns of numbers about them, one set of files per group."""

    folder: str
    splits: int
    columns: tuple[str, ...]

    def write(self, group: int, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Store one group. A repeated attempt replaces the files by equal ones."""
        os.makedirs(self.folder, exist_ok=True)
        for name, column in zip(("keys", *self.columns), (keys, *columns)):
            part = f"{self.folder}/{uuid.uuid4().hex}.part.npy"
            np.save(part, column)
            os.replace(part, f"{self.folder}/{group}.{name}.npy")

    def of_keys(self, keys: np.ndarray) -> list[np.ndarray]:
        """As ``find``, in a table that is grouped by key."""
        return self.find(mix(keys), keys)

    def find(self, contexts: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """The columns of each key; 0 for those that the table doesn't hold."""
        found = [np.zeros(len(keys), np.int64) for _ in self.columns]
        order = np.argsort(keys)
        group = groups(contexts, keys, self.splits)[order]
        by_group = np.argsort(group.astype(np.uint16) if CLASSES * self.splits < 2**16 else group, kind="stable")
        order, group = order[by_group], group[by_group]
        begins = np.flatnonzero(np.diff(group, prepend=group[0] + 1)) if len(group) else []
        for start, stop in zip(begins, [*begins[1:], len(group)]):
            stored = _mapped(f"{self.folder}/{group[start]}.keys.npy")
            if stored is None or not len(stored):
                continue
            wanted = keys[order[start:stop]]
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            hit = stored[at] == wanted
            for name, column in zip(self.columns, found):
                column[order[start:stop][hit]] = _mapped(f"{self.folder}/{group[start]}.{name}.npy")[at[hit]].astype(np.int64)
        return found


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one that tasks open like a local one."""
    address = urlparse(table_path(spark, f"{name}/build={new_build_id()}"))
    if address.scheme not in ("", "file"):
        raise ValueError(f"workers open the files of {name} themselves: set spark.checkpoint.dir to a folder mounted on every machine")
    return unquote(address.path)


def new_table(spark: SparkSession, name: str, splits: int, columns: Iterable[str]) -> StoredTable:
    """An empty table in a folder of its own below the shared one."""
    return StoredTable(mounted_folder(spark, name), splits, tuple(columns))


def count_sequences(rows: DataFrame, sequences: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], splits: int, by_key: bool = False) -> DataFrame:
    """Packed counts of the (context, key) arrays that ``sequences`` finds in each batch of rows."""

    def counted(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed(map(sequences, slices(found)), splits, by_key)

    return rows.mapInArrow(counted, PACKED)
