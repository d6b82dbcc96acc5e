"""Test near-duplicate clustering against exact all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from floorgauge.llm import linking, shingle_weights
from floorgauge.llm.arrays import mix64
from floorgauge.llm.components import merge_components
from floorgauge.llm.near_dedup import drop_near_duplicates, find_duplicate_classes
from floorgauge.llm.weighted_minhash import compute_signature
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_documents_df,
    generate_text,
)


def compute_tf_idf(texts):
    def count_shingles(text):
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        starts = range(max(len(words) - 4, bool(words)))
        return Counter(tuple(words[start : start + 5]) for start in starts)

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)

    def compute_weight(shingle, tf):
        idf, max_idf = (
            1 + math.log((1 + len(counts)) / (1 + n)) for n in (doc_freq[shingle], 1)
        )
        return (1 + math.log(tf)) * max(idf, max_idf * 2 / 3)

    return {
        t: Counter({s: compute_weight(s, n) for s, n in shingles.items()})
        for t, shingles in counts.items()
    }


def brute_force_clusters(texts):
    vectors = compute_tf_idf(texts)
    clusters = {text: {text} for text in vectors}
    for left, right in combinations(vectors, 2):
        intersection = (vectors[left] & vectors[right]).total()
        if (
            intersection
            and intersection >= 0.8 * (vectors[left] | vectors[right]).total()
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [min(map(texts.index, clusters[text])) for text in texts]


def generate_near_duplicates(rng):
    texts = []
    for size in (1, 1, 2, 2, 3, 5, 40):
        original = generate_text(rng, rng.randint(80, 200))
        texts += [
            replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(size)
        ]
    # Add revisions similar only to adjacent ones, and texts built entirely from shared passages.
    revision = generate_text(rng, 150)
    passages = [generate_text(rng, 25) for _ in range(12)]
    for _ in range(25):
        texts.append(revision := replace_random_words(rng, revision, 2))
        texts.append(" ".join(sorted(rng.sample(passages, rng.randint(8, 10)))))
    texts += [
        "Two words",
        "two, WORDS!",
        "two words more",
        "",
        "?!",
        "echo " * 500,
        "echo " * 400,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_are_connected_components_of_similar_pairs(spark, cramped, seed):
    texts = generate_near_duplicates(random.Random(seed))
    docs_df = create_documents_df(spark if seed == 1 else cramped, enumerate(texts))
    actual = (
        find_duplicate_classes(docs_df, bucket_postings=2000)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_clusters(texts)
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == [
        expected.count(class_id) for class_id in expected
    ]
    assert [row.doc_id for row in actual if row.kept] == sorted(set(expected))


@pytest.mark.parametrize(
    "probe_rate", [0, 1], ids=["dealt by shingle", "dealt by text"]
)
def test_weights_are_exact_for_either_partitioning_of_frequent_shingles(
    spark, monkeypatch, probe_rate
):
    monkeypatch.setattr(shingle_weights, "_PROBE_RATE", probe_rate)
    texts = sorted(set(generate_near_duplicates(random.Random(3))))
    keyed_df = create_documents_df(spark, list(enumerate(texts)) * 3).toDF(
        "text_key", "text"
    )
    vectors_df = shingle_weights.build_weighted_vectors(
        keyed_df, len(texts), 10**5, 0, bucket_postings=3000
    )
    expected = compute_tf_idf(texts)
    rows = vectors_df.collect()
    doc_freq = Counter(shingle for vector in expected.values() for shingle in vector)
    assert len(rows) == sum(
        any(doc_freq[s] > 1 for s in vector) for vector in expected.values()
    )
    for row in rows:
        vector = expected[texts[row.text_key]]
        assert sorted(row.weights) == pytest.approx(
            sorted(vector[s] for s in vector if doc_freq[s] > 1)
        )
        assert row.shared + row.private == pytest.approx(vector.total())


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    elements = mix64(np.arange(300, dtype=np.uint64)).view(np.int64)
    weights_a, weights_b = rng.uniform(1, 20, (2, 300))
    weights_a[250:], weights_b[:40] = 0, 0
    signature_a, signature_b = (
        compute_signature(elements[w > 0], w[w > 0], 20_000)[1]
        for w in (weights_a, weights_b)
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(jaccard, abs=0.012)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified in each pass."""
    counts, verify = [], linking._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    return counts


def test_large_cluster_needs_about_one_comparison_per_document(spark, compared):
    rng = random.Random(4)
    original = generate_text(rng, 120)
    docs_df = create_documents_df(
        spark,
        enumerate(
            [original, *(replace_random_words(rng, original, 1) for _ in range(1500))]
        ),
    )
    assert to_multiset(find_duplicate_classes(docs_df).select("class_id")) == {
        (0,): 1501
    }
    assert sum(compared) < 3000


def test_boilerplate_texts_cluster_exactly_with_few_comparisons(spark, compared):
    rng = random.Random(6)
    template = [generate_text(rng, 25) for _ in range(5)]
    passages = [generate_text(rng, 20) for _ in range(16)]
    texts = [
        " ".join(f"{part} entry{rng.randrange(20)}" for part in template)
        for _ in range(150)
    ]
    texts += [" ".join(sorted(rng.sample(passages, 5))) for _ in range(100)]
    actual = (
        find_duplicate_classes(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in actual] == brute_force_clusters(texts)
    assert not all(row.kept for row in actual[:150])
    assert sum(compared) < math.comb(150, 2) / 4


def test_keeps_one_row_per_cluster_and_preserves_extra_columns(spark):
    rows = [(i, text, "mine", i) for i, text in enumerate(EDGE_CASE_TEXTS)]
    null_id_rows = [(None, "a", "copy", 0), (None, "a text without an id", "new", 0)]
    docs_df = create_documents_df(
        spark, rows * 2 + null_id_rows * 2, "key string, text_key long"
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [r for r in rows if r[1] != ""] + null_id_rows[1:]
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_finds_connected_components_of_long_paths(spark):
    nodes = random.Random(5).sample(range(200), 200)
    paths = nodes[:150], sorted(nodes[150:])
    edges_df = spark.createDataFrame(
        [e for p in paths for e in zip(p, p[1:])], "one int, other int"
    )
    roots_df = merge_components(edges_df.limit(0).toDF("node", "root"), edges_df)
    assert to_multiset(roots_df) == to_multiset(
        (node, min(p)) for p in paths for node in p if node != min(p)
    )
