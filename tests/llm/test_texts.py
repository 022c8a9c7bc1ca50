"""Operators over document texts, against brute-force versions on a small invented corpus."""

from __future__ import annotations

import hashlib
import itertools
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models

from claimspark.llm import exact_dedup, line_dedup, packing, repeated_text, simhash, token_counts


def words(text):
    return (text or "").encode().split()


def lowered(text):
    return (text or "").encode().lower()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


# Token counts


def test_token_counts_match_a_unigram_tokenizer(corpus, rows):
    rng = np.random.default_rng(3)
    pieces = {"▁", *"abcdexyXY.,", "▁a", "ab", "abc", "▁ab", "cde", "de", "éñ", "é", "xx", "xxxx", "word", "▁word", "end"}
    pieces = {piece: float(-rng.uniform(1, 9)) for piece in sorted(pieces)}
    spare = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", -99.0) for i in range(256)]
    judge = Tokenizer(models.Unigram([*spare, *pieces.items()], unk_id=0, byte_fallback=True))
    found = by_id(token_counts.token_counts(corpus, pieces))
    for doc_id, text, *_ in rows:
        split = [word.decode() for word in words(text)]
        assert found[doc_id].n_words == len(split)
        # The judge joins unknown neighbours; bytes are counted one by one in both.
        assert found[doc_id].n_tokens == sum(len(judge.encode("▁" + word).ids) for word in split), text


def test_token_counts_of_odd_frames(nothing, nameless):
    assert token_counts.token_counts(nothing, {"▁a": -1.0}).collect() == []
    assert sorted(row.n_words for row in token_counts.token_counts(nameless, {"▁one": -1.0}).collect()) == [0, 0, 5, 5, 5, 5]


# SimHash


def simple_fingerprint(text, width=4):
    split = lowered(text).split()
    shingles = [b" ".join(split[i : i + width]) for i in range(max(1, len(split) - width + 1))] if split else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict, radius: int) -> dict:
    root = {doc: doc for doc in prints}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and top(a) != top(b):
            root[max(top(a), top(b))] = min(top(a), top(b))
    return {doc: top(doc) for doc in prints}


def test_near_duplicates_match_all_pairs(corpus, rows):
    prints = {row[0]: simple_fingerprint(row[1]) for row in rows}
    expected = smallest_reachable(prints, 4)
    found = by_id(simhash.near_duplicates(corpus))
    assert {doc: row.fingerprint % 2**64 for doc, row in found.items()} == prints
    assert {doc: row.component_id for doc, row in found.items()} == expected
    kept = simhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_close_fingerprints_are_linked_across_parts_of_large_cells(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    monkeypatch.setattr(simhash, "GATHERED_ROWS", 100)
    monkeypatch.setattr(simhash, "UNITS", 64)
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 12)
    near = [int(rng.choice(centres)) ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(0, 9), replace=False)) for _ in range(500)]
    prints = {value: value for value in set(near)}
    frame = spark.createDataFrame([(value - 2**64 if value >= 2**63 else value,) for value in prints], "fingerprint long")
    root = {value: value for value in prints}
    pairs = [(row.a % 2**64, row.b % 2**64) for row in simhash.links(frame, radius).collect()]
    assert all(a in prints and b in prints for a, b in pairs)
    groups = defaultdict(set)
    for value, least in smallest_reachable(prints, radius).items():
        groups[least].add(value)
    parent = dict(root)

    def top(value):
        while parent[value] != value:
            value = parent[value]
        return value

    for a, b in pairs:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {value: top(value) for value in prints} == {value: least for least, group in groups.items() for value in group}


def test_near_duplicates_of_odd_frames(nothing, nameless):
    assert simhash.near_duplicates(nothing).collect() == []
    assert simhash.drop_near_duplicates(nothing).collect() == []
    assert Counter((row.doc_id, row.component_id) for row in simhash.near_duplicates(nameless).collect()) == {(7, 7): 3, (None, 7): 1, (None, None): 2}
    assert Counter(row.doc_id for row in simhash.drop_near_duplicates(nameless).collect()) == {7: 1, None: 3}


def test_unlike_texts_with_one_doc_id_all_stay(spark):
    one, other = "one two three four five six", "unlike words make up this text"
    frame = spark.createDataFrame([(7, one), (7, other), (7, other), (9, one)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(frame).collect()
    assert sorted((row.doc_id, row.text) for row in kept) == [(7, one), (7, other)]


# Packing


def test_packed_documents_round_trip(corpus, rows, monkeypatch):
    capacity = 64
    definition = packing.read_definition()
    judge = Tokenizer.from_str(definition)
    pieces = packing.pack(packing.token_pieces(corpus, definition, capacity), len(rows), capacity, group_rows=100).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in pieces:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text, *_ in rows:
        own = sorted(documents[doc_id], key=lambda row: row.piece)
        ids = judge.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(row.ids for row in own) == struct.pack(f"<{len(ids)}I", *ids), text
        assert [row.length for row in own[:-1]] == [capacity] * (len(own) - 1)
        assert [row.start for row in own] == [capacity * row.piece for row in own]
    for packed in sequences.values():
        at = 0
        for row in sorted(packed, key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= capacity
    together, _ = packing.best_fit(sorted((row.length for row in pieces), reverse=True), capacity)
    assert len(sequences) <= max(together) + 1 + 3


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(0)
    lengths = sorted((int(n) for n in rng.integers(1, 101, 700)), reverse=True)
    sequences, offsets = packing.best_fit(lengths, 100)
    room = []
    for length, sequence, offset in zip(lengths, sequences, offsets):
        fits = [left for left in room if left >= length]
        if fits:
            assert room[sequence] == min(fits)
        else:
            assert sequence == len(room)
            room.append(100)
        assert offset == 100 - room[sequence]
        room[sequence] -= length
    with pytest.raises(ValueError):
        packing.best_fit([101], 100)


def test_tasks_pack_pieces_without_their_ids(spark, monkeypatch):
    packed, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, rows: packed.append((pieces.columns, rows)) or pack(pieces, rows))
    frame = spark.createDataFrame([(1, "word " * 9000), (1, "word"), (None, "word")], "doc_id long, text string")
    rows = packing.pack_documents(frame).collect()
    [(columns, count)] = packed
    assert "ids" not in columns and count == len(rows) > 3
    assert all(len(row.ids) == 4 * row.length for row in rows)
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)


def test_packing_odd_frames(nothing, nameless):
    assert packing.pack_documents(nothing).collect() == []
    assert len(packing.pack_documents(nameless).collect()) == 6


# Shared lines


def test_shared_lines_go_from_every_document(spark, corpus, rows):
    counts = Counter(key for row in rows for key in {line.strip() for line in lowered(row[1]).split(b"\n")} - {b""})
    parts = [corpus.where(f"pmod(doc_id, 7) = {i}") for i in range(7)]
    result = line_dedup.without_lines(corpus, line_dedup.shared_lines(spark, parts, 5)).collect()
    assert len(result) == len(rows) and any(row.n_dropped for row in result)
    texts = {row[0]: row[1] for row in rows}
    for row in result:
        lines = (texts[row.row.doc_id] or "").split("\n")
        kept = [line for line in lines if counts[line.encode().lower().strip()] < 5]
        assert (row.n_lines, row.n_dropped, row.kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_a_single_file_is_counted_in_batches(spark, corpus, rows, scratch):
    corpus.coalesce(1).write.parquet(f"{scratch}/corpus")
    stored = spark.read.parquet(f"{scratch}/corpus")
    parts = line_dedup.file_batches(spark, stored)
    sizes = [part.count() for part in parts]
    assert len(sizes) == line_dedup.BATCHES and min(sizes) > 0 and sum(sizes) == len(rows)
    found = {row.doc_id: row.text for row in line_dedup.drop_shared_lines(stored, batches=parts).collect()}
    assert found == {row.doc_id: row.text for row in line_dedup.drop_shared_lines(stored).collect()}


def test_line_removal_of_odd_frames(nothing, nameless):
    assert line_dedup.drop_shared_lines(nothing).collect() == []
    result = line_dedup.drop_shared_lines(nameless, 4)
    assert result.columns == nameless.columns
    assert Counter((row.doc_id, row.text, row.n_chars) for row in result.collect()) == {(7, "", 0): 3, (None, "", 0): 3}


# Repeated passages


def without_repeats(rows, window):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        split = words(text)
        gone = set()
        for start in range(len(split) - window + 1):
            run = tuple(split[start : start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        result[doc_id] = (b" ".join(word for at, word in enumerate(split) if at not in gone).decode(), len(split), len(gone))
    return result


@pytest.mark.parametrize("window,first", [(20, 5), (8, 2), (7, 3)])
def test_repeated_passages_match_brute_force(corpus, rows, window, first):
    found = by_id(repeated_text.without_repeats(corpus, window, first))
    expected = without_repeats(rows, window)
    assert any(removed for _, _, removed in expected.values())
    assert {doc: (row.kept, row.n_words, row.n_removed) for doc, row in found.items()} == expected


def test_repeated_passages_of_odd_frames(nothing, nameless):
    assert repeated_text.without_repeats(nothing).collect() == []
    assert Counter(row.n_removed for row in repeated_text.without_repeats(nameless, 4, 2).collect()) == {0: 6}


# Exact duplicates


@pytest.mark.parametrize("content_hash", [xxhash.xxh3_128_digest, lambda text: bytes([len(text) % 5])])
def test_equal_texts_are_grouped_even_if_hashes_collide(corpus, rows, content_hash):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    found = by_id(exact_dedup.duplicate_groups(corpus, content_hash))
    assert len(found) == len(rows)
    for text, members in groups.items():
        for doc in members:
            row = found[doc]
            assert (row.keep_id, row.group_size, row.kept) == (max(members), len(members), doc == max(members))
            assert row.text_sha256 == hashlib.sha256(text).hexdigest()


def test_exact_duplicates_of_odd_frames(nothing, nameless):
    assert exact_dedup.duplicate_groups(nothing).collect() == []
    result = exact_dedup.duplicate_groups(nameless).collect()
    assert Counter((row.doc_id, row.keep_id, row.group_size, row.kept) for row in result) == {(7, 7, 4, True): 3, (None, 7, 4, False): 1, (None, None, 2, True): 2}
