"""Test best-fit packing against a linear scan of bins, and packed tokens against source texts."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from floorgauge.llm.packing import (
    PackingConstraints,
    best_fit,
    pack_documents,
    build_packed_sequences,
)
from floorgauge.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
)

ITEMS_STRATEGY = st.lists(
    st.tuples(st.integers(1, 12), st.sampled_from("abcd"), st.integers(0, 8))
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def satisfies_constraints(items, constraints):
    sizes, sources, clusters = zip(*items)
    pairs = {(left, right) for i, left in enumerate(sources) for right in sources[:i]}
    return (
        sum(sizes) <= constraints.capacity
        and len(set(sources)) <= constraints.max_sources
        and len(set(clusters)) == len(clusters)
        and not any(pair in pairs or pair[::-1] in pairs for pair in constraints.apart)
    )


@given(ITEMS_STRATEGY)
def test_best_fit_selects_fullest_compatible_bin(items):
    constraints = PackingConstraints(
        capacity=12, max_sources=2, apart=(("a", "b"), ("c", "c"))
    )
    bins = []
    for item, placement in zip(items, best_fit(items, constraints), strict=True):
        candidates = [
            (i, bin_items)
            for i, bin_items in enumerate(bins)
            if satisfies_constraints([*bin_items, item], constraints)
        ]
        if not candidates:
            bins.append([])
            candidates = [(len(bins) - 1, bins[-1])]
        bin_index, bin_items = max(
            candidates, key=lambda candidate: sum(size for size, *_ in candidate[1])
        )
        assert placement == (bin_index, sum(size for size, *_ in bin_items))
        bin_items.append(item)


def test_sequences_satisfy_constraints_and_are_nearly_full(spark, tokenizer):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(2, 90)) for _ in range(900)] + [
        "one of many copies"
    ] * 300
    rows = [
        (i, text, rng.choice(["hot", "hot", "b", "c", None]))
        for i, text in enumerate(texts)
    ]
    docs_df = create_documents_df(spark, rows, "source string")
    constraints = PackingConstraints(128, 2, (("b", None),))
    plan_df = pack_documents(docs_df, tokenizer, constraints, pool_pieces=500)
    sequences = defaultdict(list)
    for row in plan_df.orderBy("offset").collect():
        assert row.offset == sum(size for size, *_ in sequences[row.sequence_id])
        sequences[row.sequence_id].append((row.n_tokens, row.source, texts[row.doc_id]))
    assert all(
        satisfies_constraints(items, constraints) for items in sequences.values()
    )
    assert plan_df.groupBy().sum("n_tokens").first()[0] > 0.97 * 128 * len(sequences)
    repartitioned_plan_df = pack_documents(
        docs_df.repartition(7), tokenizer, constraints, pool_pieces=500
    )
    assert to_multiset(repartitioned_plan_df) == to_multiset(plan_df)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(random.Random(2), 3000)]
    rows = [(i or None, text, None, "x", "y") for i, text in enumerate(texts)]
    docs_df = create_documents_df(
        spark, rows * 2, "source string, text_key string, tokens string"
    )
    plan_df = pack_documents(docs_df, tokenizer, PackingConstraints(capacity=512))
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(docs_df, plan_df, tokenizer).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in plan_df.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        tokens_by_doc[row.doc_id] += sequence.input_ids[
            row.offset : row.offset + row.n_tokens
        ]
    encoding = tokenizer.encoding()
    assert {ids.pop() for ids in tokens_by_doc.values()} == {tokenizer.end_of_text}
    assert [encoding.decode(tokens_by_doc[row[0]]) for row in rows] == [
        text or "" for text in texts
    ]
    assert pack_documents(docs_df.limit(0), tokenizer).collect() == []


def test_cluster_column_packs_near_duplicates_separately(spark, tokenizer):
    rows = [(1, "one", "s", 7), (2, "two", "s", 7), (3, "three", "s", None)]
    docs_df = create_documents_df(spark, rows, "source string, class_id long")
    plan_rows = (
        pack_documents(docs_df, tokenizer, cluster="class_id")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sequence_id for row in plan_rows] == [0, 1, 0]
