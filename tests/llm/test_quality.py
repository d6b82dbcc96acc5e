"""Test metrics against pure Python, and policies and ablations against hand-computed cases."""

import random
import re
from collections import Counter

import pytest

from floorgauge.llm.quality import (
    BASE_POLICY,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    build_quality_metrics,
    measure,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    get_executed_plan,
    generate_text,
    words,
)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_measures(text):
    tokens = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "é",
        "\U0001f527",
        "\n",
        "\x0b",
        "#",
        "<>",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    rows = [(i or None, text, "x", 1) for i, text in enumerate(texts)] * 2
    metrics_df = build_quality_metrics(
        create_documents_df(spark, rows, "words string, n_words int")
    )
    expected = (
        (doc_id, *brute_force_measures(text or "")) for doc_id, text, *_ in rows
    )
    assert to_multiset(metrics_df.select("doc_id", *MEASURES)) == to_multiset(expected)


@pytest.fixture(scope="module")
def cases():
    """Return test cases as (text, failed rules, whether the current policy keeps the text)."""
    rng = random.Random(2)
    return [
        (generate_text(rng, 50), "", True),
        (generate_text(rng, 49), "too_short", False),
        (None, "too_short", False),
        (" ".join([generate_text(rng, 30)] * 2), "repeated_phrases", False),
        (generate_text(rng, 100_001), "too_long", True),
        (" ".join(word * 9 for word in words(rng, 60)), "long_words", True),
        (generate_text(rng, 60) + "######", "", True),
        (generate_text(rng, 60) + "#######", "symbols", False),
        (generate_text(rng, 60) + "\nagain\nagain", "repeated_lines", False),
        (generate_text(rng, 60, "cc").upper(), "shouting", False),
        (" ".join(map(str, range(1000, 1060))), "few_letters", True),
        (" ".join(map(str, range(60))), "short_words,few_letters", False),
    ]


@pytest.fixture(scope="module")
def ledger(spark, cases, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    build_quality_metrics(
        create_documents_df(spark, enumerate(text for text, *_ in cases)), path
    )
    return spark.read.parquet(path)


def test_each_rule_triggers_and_policies_use_stored_flags(ledger, cases):
    def collect_verdicts(*policy):
        return apply_policy(ledger, *policy).orderBy("doc_id").collect()

    assert [(row.failed_rules, row.kept) for row in collect_verdicts()] == [
        case[1:] for case in cases
    ]
    assert [row.doc_id for row in collect_verdicts(BASE_POLICY) if not row.kept] == [
        1,
        2,
        3,
    ]
    assert [
        row.doc_id for row in collect_verdicts(Policy("all", tuple(RULES))) if row.kept
    ] == [0, 6]


def test_ablations(ledger):
    rows = {
        (row.policy_version, row.rule): row[2:]
        for row in compute_ablations(ledger).collect()
    }
    assert len(rows) == 2 * len(RULES)
    assert rows["v1", "too_short"] == (9, 2, 2, 49, 0)
    assert rows["v1", "symbols"] == (9, 1, 0, 0, 1)
    assert rows["v2", "symbols"] == (5, 1, 1, 60, 0)
    assert rows["v2", "few_letters"] == (5, 2, 1, 60, 1)


def test_measure_uses_no_shuffle_or_python_udfs(spark):
    docs_df = create_documents_df(spark, [])
    plan = get_executed_plan(measure(docs_df))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("arrays_zip") == 1
    assert compute_ablations(build_quality_metrics(docs_df)).collect() == []
