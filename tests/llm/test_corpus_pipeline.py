"""All stages of the corpus pipeline in a row."""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_stages_pass_on_what_they_keep(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    packed = corpus_pipeline.run(spark, tiny)
    totals = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).agg(F.max("tokens"), F.count("*")).first()
    assert 0 < totals[0] <= 4096 and totals[1] > 0
    kept = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    assert kept <= {row.doc_id for row in docs.select("doc_id").collect()}


def test_an_empty_corpus_stays_empty(spark, tiny, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
