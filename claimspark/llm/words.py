"""Arrow and numpy helpers that split whole batches of texts into words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts total about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(sizes)]):
            if stop > start:
                yield batch.slice(start, stop - start)


# Bytes of one text handled at once where a text can be taken in parts.
PART_BYTES = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def parts(text: bytes, limit: int | None = None) -> Iterator[bytes]:
    """Cut a text at white space into parts of about ``limit`` bytes; a longer word stays whole."""
    limit, at = limit or PART_BYTES, 0
    while len(text) - at > limit and (space := SPACE.search(text, at + limit)):
        yield text[at : space.start()]
        at = space.end()
    yield text[at:] if at else text


def word_index(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text as numbers into the list of distinct words.

    Returns the number of words per text (NULL: 0), the word numbers of all
    texts in order, and the distinct words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    encoded = words.dictionary_encode()
    numbers = encoded.indices.to_numpy(zero_copy_only=False)
    # The split leaves an empty string where a text starts or ends with white space.
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        real = numbers != empty
        owner, numbers = owner[real], numbers[real]
    return np.bincount(owner, minlength=len(texts)), numbers, encoded.dictionary


# Odd multipliers of the word hash: one per byte value, one per place in a word.
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(0, 2**64, 1 << 12, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordSpans:
    """Places and 64-bit hashes of all words of a batch of texts.

    ``first`` and ``last`` are byte positions in ``data``, ``owner`` the number
    of the text, ``begins`` the first word of each text, with one more at the end.
    """

    def __init__(self, texts: pa.Array):
        column = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        space = (data == 32) | ((data >= 9) & (data <= 13))
        starts = ~space
        starts[1:] &= space[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        starts[inner] = ~space[inner]
        ends = ~space
        ends[:-1] &= space[1:]
        ends[inner - 1] = ~space[inner - 1]
        self.data = data
        self.offsets = offsets
        self.first = np.flatnonzero(starts)
        self.last = np.flatnonzero(ends) + 1
        self.begins = np.searchsorted(self.first, offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.begins))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        lengths = self.last - self.first
        upto = np.cumsum(lengths)
        total = lengths.astype(np.uint64)
        # A word's hash is a sum over its bytes, so it may be added up in parts.
        for at in range(0, int(upto[-1]), PART_BYTES):
            stop = min(at + PART_BYTES, int(upto[-1]))
            one, other = np.searchsorted(upto, [at, stop - 1], "right")
            begins = np.maximum(upto[one : other + 1] - lengths[one : other + 1], at)
            inside = np.minimum(upto[one : other + 1], stop) - begins
            word = np.repeat(np.arange(one, other + 1), inside)
            place = np.arange(at, stop) - (upto - lengths)[word]
            value = _BYTE[self.data[self.first[word] + place]]
            value = value * _PLACE[place & 4095] + (place >> 12).astype(np.uint64)
            total[one : other + 1] += np.add.reduceat(mix(value), begins - at)
        return mix(total)
