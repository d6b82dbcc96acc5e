"""The ready-made queries on the sample tables, on odd rows and on empty tables."""

import hashlib
import zlib

import duckdb
import pytest

from floorgauge.definitions import load_definition
from floorgauge.llm import queries
from floorgauge.llm.corpus import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, save_tables

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.document_shards,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.quality_verdicts,
    queries.document_languages,
]
QUERIES_WITH_SQL = [
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.quality_verdicts,
]
# These are fake credentials for testing.
TEXTS = [
    f"é token={'0f' * 12} AKIA{'Q' * 16}",
    *(text and text[:2000] for text in EDGE_CASE_TEXTS * 2),
]


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    benchmark = [
        (10, "echo " * 14),
        (9, "the same long"),
        (8, "same long line"),
        (7, None),
    ]
    input_dir = tmp_path_factory.mktemp("odd")
    return save_tables(input_dir, documents=list(enumerate(TEXTS)), benchmark=benchmark)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, samples, odd, query):
    for input_dir in (str(samples / "sf0.001"), odd):
        with duckdb.connect() as connection:
            for table in ("documents", "benchmark"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
                )
            expected = connection.sql(load_definition(query.__name__)).to_arrow_table()
        assert_same_rows(query(spark, input_dir), expected)


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_returns_one_row_per_document_without_nulls(spark, odd, tmp_path, query):
    rows = query(spark, odd).drop("grown_shard").collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    assert not any(None in tuple(row) for row in rows)
    assert query(spark, save_tables(tmp_path)).collect() == []


def test_reports_document_sizes_checksums_and_secret_spans(spark, odd):
    shards_df = (
        queries.document_shards(spark, odd)
        .orderBy("doc_id")
        .select("size", "text_crc32")
    )
    encoded = [(text or "").encode() for text in TEXTS]
    assert shards_df.collect() == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]

    findings = queries.secret_findings(spark, odd).filter("doc_id = 0").first()
    base_spans = ["assign:8:32", "hex:8:32", "access:33:53"]
    assert findings[1:5] == (
        1,
        1,
        1,
        hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
    )
    assert [
        span for span in findings.spans.split(",") if not span.startswith("random")
    ] == base_spans


def test_held_out_accuracy_on_sample_tables(spark, samples):
    input_dir = str(samples / "sf0.1")

    def compute_accuracy(query, label_table, match_condition):
        held_out_df = query(spark, input_dir).filter("held_out")
        labelled_df = held_out_df.join(
            read_table(spark, input_dir, label_table), "doc_id"
        )
        return labelled_df.selectExpr(f"avg(int({match_condition}))").first()[0]

    assert (
        compute_accuracy(queries.toxicity_scores, "labels", "predicted = toxic") > 0.98
    )
    assert (
        compute_accuracy(queries.document_languages, "documents", "lang_pred = lang")
        > 0.98
    )
