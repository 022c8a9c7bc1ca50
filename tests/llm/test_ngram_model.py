"""The word pair model against a plain version with dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from claimspark.llm import grams, ngram_model


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def plain_model(texts):
    """Function giving the probability of a token after another, and the counts of single tokens."""
    pairs = Counter(pair for text in texts for pair in zip(["start", *tokens_of(text)], tokens_of(text)))
    single = Counter(token for text in texts for token in tokens_of(text))
    after, before = defaultdict(list), Counter(token for _, token in pairs)
    for (prior, _), count in pairs.items():
        after[prior].append(count)
    often = lambda counts: [sum(count == times for count in counts) for times in (1, 2, 3, 4)]
    high, low = ngram_model.discounts(often(pairs.values())), ngram_model.discounts(often(before.values()))
    off = lambda count, by: by[min(count, 3) - 1] if count else 0.0
    spare = sum(off(count, low) for count in before.values()) / len(pairs)

    def chance(prior, token):
        lower = (before[token] - off(before[token], low)) / len(pairs) + spare / (len(before) + 1)
        if prior not in after:
            return lower
        count, counts = pairs[prior, token], after[prior]
        return (count - off(count, high) + sum(off(c, high) for c in counts) * lower) / sum(counts)

    return chance, single


@pytest.mark.parametrize("combined", [3_000_000, 50])
def test_scores_match_a_plain_model(corpus, rows, monkeypatch, combined):
    monkeypatch.setattr(grams, "COMBINED", combined)
    learned = corpus.where("doc_id % 3 != 0")
    chance, single = plain_model([row[1] for row in rows if row[0] % 3])
    total, kinds = sum(single.values()), len(single)
    model = ngram_model.train(learned)
    assert (model.tokens, model.known) == (total, kinds)
    found = {row.doc_id: row for row in ngram_model.scored(corpus, model).collect()}
    for doc_id, text, *_ in rows:
        tokens, row = tokens_of(text), found[doc_id]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(single[token] > 0 for token in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((single[token] + 0.5) / (total + 0.5 * (kinds + 1))) for token in tokens))
        assert row.score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(["start", *tokens], tokens)))


def test_chances_of_all_tokens_add_up_to_one(corpus, rows):
    chance, single = plain_model([row[1] for row in rows])
    for prior in ["start", b"never seen", *list(single)[:5]]:
        assert sum(chance(prior, token) for token in single) + chance(prior, b"never seen") == pytest.approx(1)


def test_scores_without_training_texts_and_of_nameless_rows(corpus, nothing, nameless):
    assert ngram_model.scored(nothing, ngram_model.train(corpus)).collect() == []
    empty = ngram_model.train(nothing)
    assert {(row.n_known, row.base_score, row.score) for row in ngram_model.scored(corpus, empty).collect()} == {(0, 0.0, 0.0)}
    assert [row.n_tokens for row in ngram_model.scored(nameless, ngram_model.train(nameless)).orderBy("n_tokens").collect()] == [1, 1, 6, 6, 6, 6]


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_words_are_hashed_alike_wherever_blocks_end(rows, monkeypatch, block):
    monkeypatch.setattr(grams, "BLOCK", block)
    texts = [row[1] for row in rows]
    words = grams.HashedWords(pa.array(texts, pa.string()), b" \t", b".,\n\x0b\x0c\r")
    split = [[part.split() for part in re.split(rb"[.,\n\x0b\x0c\r]", (text or "").encode().lower())] for text in texts]
    plain = [(owner, word, at > 0) for owner, parts in enumerate(split) for part in parts for at, word in enumerate(part)]
    assert words.sizes.tolist() == [sum(map(len, parts)) for parts in split]
    assert [(owner, words.text(i).encode(), linked) for i, (owner, linked) in enumerate(zip(words.owner.tolist(), words.linked.tolist()))] == plain
    by_hash = defaultdict(set)
    for i, value in enumerate(words.hashes.tolist()):
        by_hash[value].add(words.text(i))
    assert len(by_hash) == len(set().union(*by_hash.values())) == sum(map(len, by_hash.values()))


def test_tables_hold_what_was_stored(spark):
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64))
    table = grams.new_table(spark, "table_test", 3, ["place"])
    group = grams.groups(keys, keys, 3)
    for number in np.unique(group):
        table.write(int(number), keys[group == number], np.flatnonzero(group == number) + 1)
    assert table.find(keys, keys)[0].tolist() == list(range(1, 1001))
    assert not table.find(keys + np.uint64(1), keys + np.uint64(1))[0].any()
