"""Test that each pipeline stage removes exactly the injected content it targets."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from floorgauge.sources import scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_documents_df,
    add_toxic_words,
    generate_text,
    save_tables,
)

FOOTER = "a footer that many pages carry"


def test_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean = [generate_text(rng, 120) for _ in range(200)]
    benchmark_text = generate_text(rng, 30)
    toxic = [add_toxic_words(rng, generate_text(rng, 120)) for _ in range(50)]
    injected = [
        replace_random_words(rng, clean[1], 1),
        f"{generate_text(rng, 120)} {benchmark_text}",
    ]
    texts = [f"{text}\n{FOOTER}" for text in clean + toxic + injected]
    input_dir = save_tables(
        tmp_path,
        documents=[
            (i, text, "aa", f"s{i % 5}", len(text)) for i, text in enumerate(texts)
        ],
        labels=[(i, int(i >= 200)) for i in range(0, 250, 2)],
        benchmark=[(1, benchmark_text)],
    )
    plan_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))

    def read_stage_texts(stage):
        docs_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert (
            docs_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        return [row.text for row in docs_df.orderBy("doc_id").collect()]

    expected = [texts[0], *clean[1:]]
    assert read_stage_texts("toxicity") == texts[:200] + texts[250:]
    assert read_stage_texts("line_dedup") == expected + injected
    assert read_stage_texts("near_dedup") == expected + injected[1:]
    assert read_stage_texts("decontamination") == expected
    assert sorted(row.doc_id for row in plan_df.collect()) == list(range(200))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert to_multiset(
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))
    ) == to_multiset(plan_df)


def make_filter_stage(condition):
    return lambda spark, docs_df, input_dir: docs_df.filter(condition)


def test_resumes_after_write_failure(spark, tmp_path, monkeypatch):
    input_dir = save_tables(tmp_path, documents=[(1,), (2,), (3,)])
    output_dir = str(tmp_path / "stages")
    failing_stages = [
        ("first", make_filter_stage("doc_id > 1")),
        ("second", make_filter_stage("raise_error('lost') IS NULL")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    fixed_stages = [("first", None), ("second", make_filter_stage("doc_id < 3"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", fixed_stages)
    assert to_multiset(
        corpus_pipeline.run(spark, input_dir, output_dir).select("doc_id")
    ) == to_multiset([(2,)])


def test_scratch_space_retains_only_last_stage_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path / "scratch"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, make_filter_stage(f"doc_id != {n}")) for n in "12"],
    )
    result_df = corpus_pipeline.run(
        spark, save_tables(tmp_path, documents=[(1,), (2,), (3,)])
    )
    assert to_multiset(result_df.select("doc_id")) == to_multiset([(3,)])
    assert len(list((tmp_path / "scratch").iterdir())) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    input_dir = save_tables(
        tmp_path, labels=[(1, None), (2, 0), (None, 0)], benchmark=[(None, None)]
    )
    rows = [
        (i or None, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_documents_df(
        spark, rows * 2, "lang string, source string, n_chars long"
    )
    colliding_columns = (
        "score toxic key text_key bitmap lines overlap kept cluster piece pool".split()
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {column}" for column in colliding_columns)
    )
    result_df = stage(spark, docs_df, input_dir)
    assert {row.doc_id for row in result_df.collect()} >= set(range(1, len(rows)))
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert set(to_multiset(result_df.select(colliding_columns))) == {
            ("mine",) * len(colliding_columns)
        }


def test_empty_tables_produce_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, save_tables(tmp_path)).collect() == []
