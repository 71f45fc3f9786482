"""The corpus pipeline on documents made up for the test, by what each stage should remove."""

from __future__ import annotations

import random

import pytest

from given_tables import data_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline", reason="the pipeline is left out")


def _text(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_each_stage_takes_what_it_should(spark, tmp_path):
    given = {name: spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels")}
    toxic = [r.text for r in given["documents"].join(given["labels"].where("toxic = 1"), "doc_id").select("text").take(3)]
    draw = random.Random(8)
    texts = [_text(draw, 150) for _ in range(6)]
    item = _text(draw, 30)
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    rows += [(10, " ".join(texts[0])), (11, " ".join([*texts[1][:-1], "changed"])), (12, " ".join([*texts[2][:50], *item])), (13, None),
             (None, "a clean text without an id"), *((20 + k, text) for k, text in enumerate(toxic))]
    # training needs labelled documents; their ids lie far above those under test
    base = given["documents"].selectExpr("doc_id + 100000 AS doc_id", "text", "lang", "source", "n_chars")
    docs = base.unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    given["labels"].withColumn("doc_id", given["labels"]["doc_id"] + 100000).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    # of equal texts the largest id stays, of near copies the smallest
    assert sorted(str(r.doc_id) for r in left if r.doc_id is None or r.doc_id < 100000) == sorted(
        ["1", "2", "3", "4", "5", "10", "13", "None"])
