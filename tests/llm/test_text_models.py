"""Mixing, archives, set hashes and toxicity scores, on small invented tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.llm import mixing, set_hash, toxicity, warc
from claimspark.llm.frames import word_count


# Mixing


def simple_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while True:
        unit = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if unit * weight[name] > most * sizes[name]}
        if not full:
            return target | {name: unit * weight[name] for name in open_}
        for name in full:
            target[name] = most * sizes[name]
            left -= target[name]
        open_ -= full


def test_sources_are_mixed_to_their_targets(corpus, rows):
    sized = corpus.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    found = mixing.mixture(sized).collect()
    size = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    total, largest, taken = Counter(), Counter(), Counter()
    for row in rows:
        total[row[3]] += size[row[0]]
        largest[row[3]] = max(largest[row[3]], size[row[0]])
    targets = simple_targets(total)
    assert len(found) == len(rows)
    for row in found:
        assert (row.size, row.source_size) == (size[row.doc_id], total[row.source])
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 2
        taken[row.source] += row.copies * row.size
    assert all(abs(taken[name] - targets[name]) <= 2 * largest[name] for name in targets)
    copies = {row.doc_id: row.copies for row in found}
    mixed = mixing.mix_documents(corpus)
    assert mixed.columns == corpus.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {doc: n for doc, n in copies.items() if n}


def test_mixing_odd_frames(nothing, nameless):
    assert mixing.mix_documents(nothing).collect() == []
    assert {row.doc_id for row in mixing.mix_documents(nameless).collect()} <= {7, None}


# Archives


def test_archived_pages_are_read_back(spark):
    pages = [(i, f"http://site.test/{i} x\n", ("<p>é" + "body " * (i % 6) * 30) if i % 5 else None) for i in range(120)]
    pages += [(500, None, ""), (None, None, "<p>" + "nameless " * 40), (None, None, "<p>" + "nameless " * 40), (501, "u", "long " * 100_000)]
    frame = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, payload string").repartition(3)
    found = warc.read_archives(spark, warc.write_archives(frame)).collect()
    assert len(found) == len(pages)
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first.setdefault(html, page_id)
    for row in found:
        if row.page_id is None:
            assert (row.record_type, row.refers_to) == ("response", None)
            continue
        html = dict((page[0], page[2]) for page in pages)[row.page_id]
        payload = (html or "").encode()
        original = first[html] if len(payload) >= 100 and first[html] != row.page_id else None
        assert (row.record_type, row.refers_to) == ("response" if original is None else "revisit", original)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (payload if original is None else None)


def test_no_pages_give_no_records(spark):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(nothing)).collect() == []


# Set hashes


def test_set_hashes_ignore_order_and_can_be_updated(spark):
    parts = [f"Paragraph {i} of this test.\n" for i in range(40)]
    mixed = random.Random(1).sample(parts, 40)
    texts = {"all": parts, "mixed": mixed, "head": parts[:25], "tail": parts[25:], "other": [f"Unlike {i}.\n" for i in range(40)], "none": []}
    frame = spark.createDataFrame([(name, "".join(found)) for name, found in texts.items()] + [("null", None), ("all", "".join(parts))], "name string, text string")
    sums = {row.name: row.sums for row in set_hash.fingerprints(frame, ["name"]).collect()}
    assert sums["all"] == sums["mixed"] and sums["none"] == sums["null"] and sums["all"] != sums["other"]
    pairs = spark.createDataFrame([(sums["all"], sums["head"], sums["tail"], sums["other"])], "whole array<long>, head array<long>, tail array<long>, other array<long>")
    row = pairs.select(
        set_hash.combined("whole", "head", -1).alias("less"), set_hash.combined("tail", "head").alias("more"),
        set_hash.likeness("whole", "head").alias("near"), set_hash.likeness("whole", "other").alias("far"), set_hash.likeness("whole", "whole").alias("same"),
    ).first()
    assert row.less == sums["tail"] and row.more == sums["all"] and sums["none"] == [0] * len(row.more)
    assert row.same == 1 and row.near > 0.5 > 0.35 > row.far >= 0


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_edits_take_the_start_of_the_next_document(corpus, rows, monkeypatch, block_rows):
    monkeypatch.setattr(set_hash, "BLOCK_ROWS", block_rows)
    texts = {row[0]: row[1] or "" for row in rows}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    found = {row.doc_id: row for row in set_hash.compared_with_edits(corpus).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        cut = len(text) // 2
        edited = text[: len(text) - cut] + texts[following[doc_id]][:cut]
        assert (found[doc_id].n_chars, found[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[doc_id].fingerprint == found[doc_id].edited_fingerprint) == (found[doc_id].near_edited == 1)
        assert (found[doc_id].near_next == 1) == (found[doc_id].fingerprint == found[following[doc_id]].fingerprint)
    assert len({row.fingerprint for row in found.values()}) >= len(set(texts.values())) - 5


def test_uneven_ids_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_hash, "BLOCK_ROWS", 7)
    ids = [*range(100), 10**15]
    placed = set_hash.in_blocks(frame := spark.createDataFrame([(i,) for i in ids], "doc_id long"), set_hash.block_ends(frame)).collect()
    assert sorted(row.doc_id for row in placed if not row.sent) == ids
    counts = Counter(row.block for row in placed if not row.sent)
    assert max(counts.values()) <= 9 and len(counts) == sum(row.sent for row in placed) == 15


def test_edits_of_odd_frames(nothing, nameless):
    assert set_hash.compared_with_edits(nothing).collect() == []
    found = set_hash.compared_with_edits(nameless).collect()
    assert sorted(row.n_chars for row in found) == [0, 0, 23, 23, 23, 23]


# Toxicity


def test_index_finds_the_exact_nearest_examples():
    rng = np.random.default_rng(4)
    vectors = []
    for i in range(700):
        terms = sorted(rng.choice(30, rng.integers(0, 6), replace=False).tolist())
        weights = rng.uniform(0.1, 1, len(terms))
        vectors.append((i, int(rng.integers(2)), terms, (weights / max(1e-9, np.linalg.norm(weights))).tolist()))
    index = toxicity.ExampleIndex(30, vectors)
    dense = np.zeros((700, 30))
    for i, _, terms, weights in vectors:
        dense[i, terms] = weights
    for i in range(0, 700, 7):
        near, cosines = index.nearest(vectors[i][2], vectors[i][3], 15)
        expected = np.sort(dense @ dense[i])[::-1][:15]
        assert np.allclose(cosines, expected[: len(cosines)]) and (len(cosines) == 15 or expected[len(cosines)] == 0)
        assert np.allclose(dense[[index.ids[j] for j in near]] @ dense[i], cosines)


def test_toxic_documents_are_found_in_held_out_rows(spark, small, nothing):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    model = toxicity.fit(docs, labels)
    scored = toxicity.toxicity_scores(docs, model).join(labels, "doc_id").where(toxicity.held_out()).collect()
    right = sum((row.score >= 0.5) == bool(row.toxic) for row in scored)
    assert right >= 0.95 * len(scored) and all(0 <= row.score <= 1 for row in scored)
    alone = [row for row in toxicity.toxicity_scores(docs, model).join(docs, "doc_id").collect() if not row.evidence]
    assert len(alone) < 0.02 * docs.count()
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() < docs.count()
    assert toxicity.toxicity_scores(nothing, model).collect() == []


def test_scores_without_labels(nameless, spark):
    model = toxicity.fit(nameless, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score for row in toxicity.toxicity_scores(nameless, model).collect()} == {0.5}


def test_workers_keep_no_model_after_scoring(spark, corpus):
    labels = corpus.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    toxicity.drop_toxic(corpus, toxicity.fit(corpus, labels)).count()

    def models(batches):
        import gc

        import pyarrow as pa

        list(batches)
        gc.collect()
        yield pa.RecordBatch.from_pydict({"n": [sum(type(held).__name__ == "ToxicityModel" for held in gc.get_objects())]})

    assert {row.n for row in spark.range(0, 64, numPartitions=8).mapInArrow(models, "n long").collect()} == {0}
