"""Test the filtered join against a brute-force comparison of every window at every position."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorgauge.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_contamination,
)
from floorgauge.llm.window_index import MatchingConfig, WindowIndex, Windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_documents_df,
    get_executed_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, config=MatchingConfig()):
    """Return the word count, the matched word positions and the matching benchmark item IDs."""

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        window_size = min(len(item), config.window)
        shingle_size = min(window_size, config.shingle)
        offsets = range(window_size - shingle_size + 1)
        min_matches = math.ceil(config.containment * len(offsets) - 1e-9)
        for window in {
            tuple(item[i : i + window_size]) for i in range(len(item) - window_size + 1)
        }:
            for start in (
                range(len(words) - window_size + 1) if set(window) & set(words) else ()
            ):
                span = tuple(words[start : start + window_size])
                if (
                    sum(
                        span[k : k + shingle_size] == window[k : k + shingle_size]
                        for k in offsets
                    )
                    >= min_matches
                ):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


def get_hit_positions(hits):
    return {position for hit in hits for position in range(hit["start"], hit["end"])}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abA  ", max_size=30), max_size=4),
    st.lists(st.text("ab  ", max_size=24), max_size=4),
    st.builds(
        MatchingConfig,
        st.integers(3, 6),
        st.integers(1, 3),
        st.sampled_from([0.3, 0.7, 1.0]),
    ),
    st.integers(0, 99),
)
def test_index_matches_brute_force_for_any_rarity_order(texts, items, config, seed):
    ids = pa.array(map(str, range(len(items))), pa.string())
    windows = Windows(ids, pa.array(items, pa.string()), config)
    rarity = np.random.default_rng(seed).integers(0, 4, len(windows.vocabulary))
    actual = (
        WindowIndex(windows, rarity).probe(pa.array(texts, pa.string())).to_pylist()
    )
    assert [
        (row["n_words"], get_hit_positions(row["hits"]), row["item_ids"])
        for row in actual
    ] == [
        brute_force_contamination(text, list(enumerate(items)), config)
        for text in texts
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 350])
def test_injected_passages_and_edge_cases_match_brute_force(cramped, block_bytes):
    rng = random.Random(1)
    passages = [generate_text(rng, size) for size in (13, 14, 30, 40, 6)]
    items = [*enumerate(passages, 8), (8, passages[0]), (3, passages[2]), (None, "a b")]
    items += [(4, None), (5, "?!"), (6, "echo " * 20), (7, "已检查　好")]
    variants = [
        replace_random_words(rng, p, n_edits).upper()
        for p in passages
        for n_edits in (0, 1, 2)
    ]
    texts = [
        f"{generate_text(rng, 9)}, {a}\n{b}"
        for a, b in zip(variants, reversed(variants))
    ] + EDGE_CASE_TEXTS
    rows = [(i or None, text, "mine") for i, text in enumerate(texts)]
    docs_df = create_documents_df(cramped, rows + rows[:2], "overlap string")
    benchmark_df = cramped.createDataFrame(items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(docs_df)
    for row in actual:
        assert (
            row.n_words,
            get_hit_positions(row.hits),
            row.item_ids,
        ) == brute_force_contamination(row.text, items)
        assert row.n_hit == len(get_hit_positions(row.hits))


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    item = generate_text(random.Random(2), 13)
    rows = [(1, "x " * 247 + item, 0), (2, "x " * 248 + item, 0), (3, None, 0)]
    docs_df = create_documents_df(spark, rows, "contaminated int")
    benchmark_df = spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert to_multiset(clean_df) == to_multiset(rows[1:])
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("overlap(") == 1
    )
    assert to_multiset(decontaminate(docs_df, benchmark_df.limit(0))) == to_multiset(
        rows
    )
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []
