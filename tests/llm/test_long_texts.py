"""Very long texts are handled in parts, with the same results and little memory."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from claimspark.llm import repeated_text, simhash, words

# Words of many lengths between white space of all kinds, made up for the test.
TEXT = " \n" + " ".join(["a", "Bc", "déf\t", "x" * 40, "\x0b", "one\x0ctwo", "same", "same"] * 9) + "\r "


@pytest.fixture(params=[1, 7, 33, 1 << 20])
def part_bytes(request, monkeypatch):
    monkeypatch.setattr(words, "PART_BYTES", request.param)


def test_parts_keep_all_words(part_bytes):
    for text in (TEXT.encode(), b"", b" ", b"one", b" one"):
        assert [word for part in words.parts(text) for word in part.split()] == text.split()


@pytest.mark.parametrize("width", [1, 4, 1000])
@pytest.mark.parametrize("text", [TEXT, "", "\n ", "one", "one two three"])
def test_fingerprints_do_not_depend_on_parts(part_bytes, width, text):
    found = text.encode().lower().split()
    shingles = [b" ".join(found[at : at + width]) for at in range(max(1, len(found) - width + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
    assert simhash.fingerprint(text, width) % 2**64 == expected


def test_word_hashes_do_not_depend_on_parts(part_bytes):
    texts = [TEXT, None, "", "same", "y" * 10_000, "same x"]
    spans = words.WordSpans(pa.array(texts, pa.string()))
    found = [word for text in texts for word in (text or "").encode().split()]
    hashes = spans.hashes()
    assert len(hashes) == len(found)
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))
    one = np.concatenate([words.WordSpans(pa.array([text], pa.string())).hashes() for text in texts])
    assert (hashes == one).all()


def test_ranges_are_removed_in_parts(part_bytes):
    found = TEXT.encode().split()
    ranges = [2 << 32 | 5, 4 << 32 | 8, 20 << 32 | 21, (len(found) - 1) << 32 | (len(found) + 9)]
    gone = {*range(2, 8), 20, len(found) - 1}
    kept = b" ".join(word for at, word in enumerate(found) if at not in gone)
    assert repeated_text.without_ranges(TEXT.encode(), ranges) == (kept, len(found), len(gone))
    assert repeated_text.without_ranges(TEXT.encode(), None) == (b" ".join(found), len(found), 0)
    assert repeated_text.without_ranges(b"", None) == (b"", 0, 0)


@pytest.mark.parametrize(
    "step",
    [
        "simhash.fingerprint(text)",
        "WordSpans(pa.array([text])).hashes()",
        "without_ranges(text.encode(), [5 << 32 | 4_000_000])",
    ],
)
def test_a_text_of_50_mb_takes_less_than_1_gb(step):
    program = f"""
import resource
import pyarrow as pa
from claimspark.llm import simhash
from claimspark.llm.repeated_text import without_ranges
from claimspark.llm.words import WordSpans
text = " ".join(map(str, range(6_400_000)))
assert len(text) > 50e6 - 2e6
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
{step}
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 1000, done.stdout
