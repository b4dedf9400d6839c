"""The stages one after the other on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.test_classifiers import WORDS, prose


def test_each_stage_removes_what_it_should(spark):
    rng = random.Random(4)
    rows = [(i, prose(lang, rng, 200), lang) for i, lang in enumerate(list(WORDS) * 20)]
    junk = [(100 + i, " ".join(f"{w.upper()}!!" for w in prose("en", rng, 80).split()), "en") for i in range(40)]
    copies = [(200 + i, rows[0][1], "en") for i in range(5)]
    near = [(300, rows[1][1] + " again", "de")]
    numbers = [(400, "12 34 56", "en")]
    docs = spark.createDataFrame(
        [(i, t, lang, "made up", len(t)) for i, t, lang in [*rows, *junk, *copies, *near, *numbers]],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    root = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1) for i, *_ in rows] + [(i, 0) for i, *_ in junk] + [(400, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")

    kept = {i for i, *_ in [*rows, *junk, *copies, *near, *numbers]}
    gone = [set(range(100, 140)), {400}, {0, 200, 201, 202, 203}, {300}]
    left = docs
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        left = stage(spark, left, root)
        assert left.columns == docs.columns
        left = spark.createDataFrame(left.collect(), docs.schema)
        kept -= dropped
        assert {r.doc_id for r in left.collect()} == kept
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == kept


def test_unlabelled_and_odd_documents(spark, docs, odd_texts):
    rng = random.Random(6)
    rows = [(i, prose("en", rng, 100)) for i in range(20)]
    odd = [(100 + i, t) for i, t in enumerate(odd_texts)]
    twice = docs([*rows, *rows, *odd]).selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars")
    for table, kept in ((twice, set(range(20))), (twice.where("false"), set())):
        root = tempfile.mkdtemp(prefix="corpus-")
        table.write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
        packed = [r.doc_id for r in corpus_pipeline.run(spark, root).where("start = 0").collect()]
        assert len(packed) == len(set(packed))
        assert {i for i in packed if i < 100} == kept
