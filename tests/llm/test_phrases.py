"""Phrase mining against counts of all phrases of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claimspark.llm import grams, phrases


def all_phrases(rows, top, least, percent):
    """Best phrases of each language from the counts of every phrase."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        n = sum(count for phrase, count in found.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = {part for phrase, a in candidates.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= percent * found[part]}
        scored = []
        for phrase, a in candidates.items():
            if phrase in inside:
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    """Sentences made up for this test, with fixed phrases among random words."""
    rng = random.Random(3)
    words = [chr(97 + i) + rng.choice("éAß") for i in range(26)]
    fixed = ["New York City", "ice cream", "ice cream", "et al", "a a a a", "É É", "on the other"]
    made = [(" ".join(rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) + rng.choice(["", "", "", ".", ",\t"]) for _ in range(60)), rng.choice(["en", "de", None])) for _ in range(150)]
    return made + [(None, "en"), ("", None), ("!?", "de"), ("one", "fr"), ("\x0b x\x0cy", "und")]


@pytest.mark.parametrize("top, least, percent, deeper", [(2000, 10, 50, 2), (5, 10, 50, 2), (12, 3, 20, 1.1), (40, 4, 90, 1.5)])
def test_phrases_match_counts_of_all(spark, texts, monkeypatch, top, least, percent, deeper):
    monkeypatch.setattr(phrases, "DEEPER", deeper)
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "text string, lang string, rank int, key string").repartition(4)
    found = phrases.best_phrases(docs, top, least, percent)
    assert sorted(tuple(row) for row in found.collect()) == all_phrases(texts, top, least, percent)


def test_no_phrases(nothing, nameless):
    assert phrases.best_phrases(nothing).collect() == []
    assert phrases.best_phrases(nameless).collect() == []
    found = phrases.best_phrases(nameless, min_count=2)
    assert {row.phrase for row in found.collect()} == {"one two three", "two three four", "three four five"}
