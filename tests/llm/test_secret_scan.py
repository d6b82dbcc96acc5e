"""Tests for pattern spans against reference regexes and for the Markov models on unseen tokens.

All credentials in this file are fake.
"""

import random
import re
import string

import pytest

from floorgauge.llm.secret_scan import (
    redact_secrets,
    scan_secrets,
    train_on_corpus,
    train_scanner,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
    words,
)

BASE62 = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def generate_random_key(rng, alphabet=BASE62):
    return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))


def generate_identifier(rng):
    parts = words(rng, 8)
    return rng.choice(
        ["_".join(parts), "".join(map(str.title, parts)), "_".join(parts).upper()]
    )


def find_pattern_spans(text):
    rules = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = sorted(
        (match.start(group), kind, match.end(group))
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [
        (("assign", "access", "hex")[kind], start, end) for start, kind, end in spans
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(1)
    samples = [(generate_random_key(rng), True) for _ in range(300)] + [
        (None, True),
        ("skipped", None),
    ]
    samples += [
        (f"{generate_identifier(rng)} {generate_text(rng, 9)}", False)
        for _ in range(1000)
    ]
    return train_scanner(
        spark.createDataFrame(samples, "text string, is_secret boolean")
    )


def test_pattern_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é",
        "\U0001f527",
        "\n",
    ]
    fragments += ["AKIA", "ABCDEFG2", "0123456789ab", "abc", "x.y", "secret="]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    docs = create_documents_df(
        spark, [(i or None, text, 0) for i, text in enumerate(texts)] * 2, "secrets int"
    )
    rows = scan_secrets(docs, scanner).collect()
    assert len(rows) == 2 * len(texts)
    assert {span.kind for row in rows for span in row.secrets} > {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_spans(row.text)


def test_distinguishes_unseen_keys_from_identifiers(spark, scanner):
    rng = random.Random(3)
    alphabets = [BASE62, BASE62 + "+/", string.ascii_lowercase + string.digits]
    keys = [
        [generate_random_key(rng, rng.choice(alphabets)) for _ in range(2)]
        for _ in range(200)
    ]
    texts = [
        f"é\U0001f527 {a}, {generate_identifier(rng)} 4111222233334444 ü{b}"
        for a, b in keys
    ]
    rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), scanner)
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        [row.text[span.start : span.end] for span in row.secrets] for row in rows
    ]
    assert sum(actual == expected for actual, expected in zip(detected, keys)) >= 198


def test_trains_on_unlabelled_corpus(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 200) for _ in range(100)] + [
        f"token={generate_random_key(rng, '0123456789abcdef')}"
    ]
    scanner = train_on_corpus(create_documents_df(spark, enumerate(texts)))
    text = f"{''.join(words(rng, 9))} {(key := generate_random_key(rng))}"
    [span] = (
        scan_secrets(create_documents_df(spark, [(1, text)]), scanner).first().secrets
    )
    assert (span.kind, text[span.start : span.end]) == ("random", key)


def test_reports_only_pattern_matches_without_training_data(spark):
    docs = create_documents_df(
        spark, [(1, f"{generate_random_key(random.Random(5))} passwd: hunter2")]
    )
    scanner = train_on_corpus(docs.limit(0))
    assert [span.kind for span in scan_secrets(docs, scanner).first().secrets] == [
        "assign"
    ]
    assert scan_secrets(docs.limit(0), scanner).collect() == []


def test_redaction_merges_overlapping_spans(spark, scanner):
    texts = [f"{'ab12' * 6} é token = '{'0f' * 20}.x', done", "nothing", None]
    docs = create_documents_df(
        spark, [(i, text, 7) for i, text in enumerate(texts)], "secrets int"
    )
    assert to_multiset(redact_secrets(docs, scanner)) == to_multiset(
        [(0, "[SECRET] é token = '[SECRET]', done", 7), (1, "nothing", 7), (2, None, 7)]
    )


def test_redaction_updates_n_chars(spark, scanner):
    docs = create_documents_df(
        spark, [(1, f"é {'0f' * 20}", 42), (2, None, 0)], "n_chars long"
    )
    assert to_multiset(redact_secrets(docs, scanner)) == to_multiset(
        [(1, "é [SECRET]", 10), (2, None, 0)]
    )
