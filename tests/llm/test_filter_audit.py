"""The filter audit against filters applied one after another to every document."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from claimspark.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, key int, part int"


def fails(text):
    words = text.encode().split()
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= letter <= "Z" for letter in text) > 3 * len(text),
        "D": any(letter in "#$%&*|" for letter in text),
    }


def applied_in_order(rows, labels):
    """{(part, order, step): counts} by removing documents filter by filter."""
    failed = []
    for doc_id, text, lang, *_ in rows:
        found = fails(text or "")
        found["E"] = doc_id is not None and any(other[0] is not None and other[0] < doc_id and (other[1] or "") == (text or "") for other in rows)
        failed.append((lang or "", found, labels.get(doc_id, (None, None))))
    result = {}
    for part in {part for part, _, _ in failed}:
        total = defaultdict(int)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [row for row in failed if row[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                out = [row for row in left if row[1][letter]]
                again = sum(row[1][letter] for row in gone)
                only = sum(row[0] == part and row[1][letter] and sum(row[1].values()) == 1 for row in failed)
                left, gone = [row for row in left if not row[1][letter]], gone + out
                total[letter] += len(out)
                result[part, order, step] = [len(left), len(out), again, only, sum(row[2][0] == 1 for row in out), sum(row[2][1] == 1 for row in out)]
        for (of, order, step), counts in result.items():
            if of == part:
                counts.append(total[order[step - 1]])
    return result


@pytest.fixture(scope="module")
def texts():
    """Texts made up for this test so that every filter and many sets of them fail."""
    many = " ".join(f"word{i}" for i in range(210))
    texts = [many, many, many.upper(), many + " #", "same " * 300, "SAME " * 300, "same | " * 200, "", None, "short", "Short", "é" * 90 + "AAA", "é" * 97 + "AAA", "a\x0bb", "a b " * 200]
    return [(i * 7 % 31, text, ["en", "de", None, ""][i % 4], 1, 2) for i, text in enumerate(texts * 2)] + [(None, "short", "en", 1, 2)]


def test_audit_matches_filters_applied_in_order(spark, texts, tmp_path):
    labels = [(doc_id, doc_id % 2 if doc_id % 5 else None, int(doc_id % 3 == 0)) for doc_id, *_ in texts if doc_id is not None and doc_id % 4]
    spark.createDataFrame(texts, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").distinct().write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", *filter_audit.COUNTS, "shapley"]
    expected = applied_in_order(texts, {doc_id: (quality, toxic) for doc_id, quality, toxic in labels})
    assert {tuple(row[:3]): list(row[3:]) for row in found.collect()} == expected


def test_no_documents_give_no_rows(spark):
    cells = spark.createDataFrame([], "part string, failed int, documents long, good long, toxic long")
    assert filter_audit.interactions(cells, "AB").collect() == []
    one = spark.createDataFrame([("x", 3, 5, 2, 1)], cells.schema)
    rows = sorted(tuple(row) for row in filter_audit.interactions(one, "AB").collect())
    assert rows == [("x", "AB", 1, 0, 5, 0, 0, 2, 1, 5), ("x", "AB", 2, 0, 0, 5, 0, 0, 0, 5), ("x", "BA", 1, 0, 5, 0, 0, 2, 1, 5), ("x", "BA", 2, 0, 0, 5, 0, 0, 0, 5)]
