"""Test line deduplication against hand-computed cases and a pure-Python reference."""

import random

from floorgauge.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
)


def brute_force_line_dedup(rows):
    def dedup_key(line):
        return line.encode().strip().lower().decode()

    def nulls_last_key(doc_id):
        return (doc_id is None, doc_id)

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(dedup_key(line), doc_id)

    def drop_duplicate_lines(doc_id, text):
        lines = text.split("\n")
        return "\n".join(
            x
            for x in lines
            if len(dedup_key(x)) < 10 or first_doc_ids[dedup_key(x)] == doc_id
        )

    return [
        (doc_id, text and drop_duplicate_lines(doc_id, text)) for doc_id, text in rows
    ]


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    first = "Shared line\nShared line\nnine char\nÉcole du soir\nééééééééé"
    second = " \tSHARED LINE\r\nnine char\nécole du soir\nshared  line\nshared line\nééééééééé"
    docs_df = create_documents_df(spark, [(2, second), (-1, first), (3, "shared line")])
    assert to_multiset(dedup_lines(docs_df)) == to_multiset(
        [(-1, first), (2, "nine char\nécole du soir\nshared  line\nééééééééé"), (3, "")]
    )
    bitmaps_df = (
        build_keep_bitmaps(docs_df)
        .orderBy("doc_id")
        .select("n_lines", "n_dropped", "keep_runs")
    )
    assert bitmaps_df.collect() == [
        (5, 0, [(0, 5)]),
        (6, 2, [(1, 3), (5, 1)]),
        (1, 1, []),
    ]


def test_frequent_lines_and_edge_cases_match_brute_force(cramped):
    rng = random.Random(1)
    line_pool = ["a line that is everywhere"] * 100 + [
        generate_text(rng, rng.randint(1, 4)) for _ in range(200)
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(900)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:3],
        (rows[3][0], texts[4]),
        (None, texts[5] + "\nonly without an id"),
    ]
    assert to_multiset(dedup_lines(create_documents_df(cramped, rows))) == to_multiset(
        brute_force_line_dedup(rows)
    )


def test_updates_n_chars_and_preserves_other_columns(spark):
    rows = [(1, "the first line", 14, "a", 1), (2, "the first line\né", 16, "b", 2)]
    extra_schema = "n_chars long, bitmap string, text_key int"
    docs_df = create_documents_df(
        spark, [*rows, (3, None, None, None, 3)], extra_schema
    )
    result_df = dedup_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        [rows[0], (2, "é", 1, "b", 2), (3, None, None, None, 3)]
    )
    assert dedup_lines(docs_df.limit(0)).collect() == []


def test_plan_range_partitions_hashes_once_and_has_no_python_udfs(spark):
    plan = get_executed_plan(
        build_keep_bitmaps(create_documents_df(spark, [(1, "some long line")]))
    )
    assert (
        plan.count("rangepartitioning(high") == 1
        and "hashpartitioning(high" not in plan
    )
    assert "Python" not in plan and "Arrow" not in plan
