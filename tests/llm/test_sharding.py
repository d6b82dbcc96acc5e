"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from floorgauge.llm.sharding import assign_shards, shard_mixture, write_shards
from tests.llm.corpora import to_multiset, create_documents_df


@pytest.fixture(scope="module")
def docs(cramped):
    sources = random.Random(1).choices(
        ["hot", "b", "c", "rare", None], [50, 25, 15, 1, 9], k=1003
    )
    return create_documents_df(
        cramped,
        [(i, f"text {i}", source) for i, source in enumerate(sources)],
        "source string",
    )


def test_orders_documents_by_fractional_rank(docs):
    ids_by_source = defaultdict(list)
    for row in sorted(
        docs.selectExpr("xxhash64(3, doc_id)", "doc_id", "source").collect()
    ):
        ids_by_source[row.source or ""].append(row.doc_id)
    expected = sorted(
        (Fraction(2 * rank + 1, 2 * len(ids)), source, doc_id)
        for source, ids in ids_by_source.items()
        for rank, doc_id in enumerate(ids)
    )
    actual = (
        assign_shards(docs.repartition(5), 7, seed=3).orderBy("shard", "slot").collect()
    )
    assert [row.doc_id for row in actual] == [doc_id for *_, doc_id in expected]


@pytest.mark.parametrize("shards", [1, 40, 2000])
def test_shards_are_balanced_contiguous_and_stratified(docs, shards):
    sharded_df = assign_shards(docs, shards)
    assignments = sharded_df.select("shard", "slot").collect()
    sizes = Counter(row.shard for row in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert {sizes[shard] for shard in range(shards)} <= {
        1003 // shards,
        1003 // shards + 1,
    }
    assert (
        shard_mixture(sharded_df).filter("abs(n_rows - expected_rows) >= 2").collect()
        == []
    )


def test_handles_duplicate_keys_null_keys_and_column_name_collisions(spark):
    rows = [
        (1, "a", "s", 5, 6, "x"),
        (1, "a", "s", 5, 6, "x"),
        (None, None, None, 7, 8, "y"),
    ]
    docs = create_documents_df(
        spark, rows, "source string, row int, position int, shard string"
    )
    sharded_df = assign_shards(docs, 2)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        row[:-1] for row in rows
    )
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        [(0, 0), (0, 1), (1, 0)]
    )
    assert assign_shards(docs.limit(0), 2).collect() == []


def test_writes_each_document_once_in_slot_order(docs, tmp_path):
    write_shards(docs.union(docs.limit(5)), str(tmp_path / "shards"), 3)
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row.pop("slot") for row in rows] == list(range(len(rows)))
        written_rows += [row.values() for row in rows]
    assert to_multiset(written_rows) == to_multiset(docs)
