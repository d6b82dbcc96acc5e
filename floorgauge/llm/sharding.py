"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving.

Each source is shuffled by a seeded hash, and row ``i`` of its ``n`` rows gets the fractional rank
``(i + 1/2) / n``. Sorting all rows by that rank spreads every source evenly over the global order,
so any contiguous range has the same mixture. The sorted rows are then split into equal shards.

Both orderings are distributed sorts with row numbers derived from partition offsets. No window
function is used, so even a source that dominates the corpus is spread over all tasks without skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.corpus import text_key, unique_column_name
from floorgauge.operators.ranking import number_rows
from floorgauge.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_col: str = "doc_id",
    stratum_col: str = "source",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within that shard.

    Existing columns with those names are replaced. Shard sizes differ by at most one row. The
    result depends on the data and seed, not on input order or partitioning. Nulls in
    ``stratum_col`` form their own stratum. Rows with a duplicate or null ``key_col`` get distinct
    slots in arbitrary order. All columns go through both sorts, so pass a narrow DataFrame, as
    ``write_shards`` does.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # Materialize because a sort reads its input twice, first to sample range partition bounds.
    hashed = materialize(
        df.select(
            F.struct(stratum_col).alias("stratum"),
            F.struct(F.xxhash64(F.lit(seed), key_col).alias("draw"), key_col).alias(
                "luck"
            ),
            F.struct("*").alias("row"),
        )
    )
    shuffled, total_rows = number_rows(
        hashed.orderBy("stratum", "luck").drop("luck"), "number"
    )
    stratum_stats = materialize(
        shuffled.groupBy("stratum").agg(
            F.min("number").alias("first"), F.count("*").alias("size")
        )
    )
    fractional_rank = (F.col("number") - F.col("first") + 0.5) / F.col("size")
    interleaved = (
        shuffled.join(stratum_stats, "stratum")
        .orderBy(fractional_rank, "number")
        .select("row")
    )
    shard_expr = f"position * {n_shards} div {max(total_rows, 1)}L"
    shard_start_expr = f"({shard_expr} * {total_rows}L + {n_shards - 1}) div {n_shards}"
    assigned_row = (
        F.col("row")
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(f"position - {shard_start_expr}"))
    )
    numbered = number_rows(interleaved, "position", after=-1).rows
    return numbered.select(assigned_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write documents to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Shard assignment sorts only the keys; texts are shuffled to join their assignments and again to
    be written. Rows are deduplicated on id, source and text. A large shard is split into several
    files whose names follow slot order.
    """
    key_col = unique_column_name(docs, "key")
    dedup_key = F.struct("doc_id", "source", text_key().alias("text_key"))
    keyed = docs.drop("shard", "slot").withColumn(key_col, dedup_key)
    assignments = assign_shards(
        keyed.select(key_col, "source").distinct(), n_shards, seed, key_col
    )
    sharded = (
        keyed.dropDuplicates([key_col])
        .join(assignments.drop("source"), key_col)
        .drop(key_col)
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_mixture(sharded: DataFrame, stratum_col: str = "source") -> DataFrame:
    """Return actual ``n_rows`` and proportional ``expected_rows`` for each stratum in each shard."""
    counts = materialize(
        sharded.groupBy("shard", F.struct(stratum_col).alias("stratum")).count()
    )
    total_rows = counts.agg(F.sum("count")).first()[0]
    shard_totals, stratum_totals = (
        counts.groupBy(name).agg(F.sum("count").alias(f"{name}_rows"))
        for name in ("shard", "stratum")
    )
    expected = F.col("shard_rows") / F.lit(total_rows) * F.col("stratum_rows")
    return (
        counts.join(shard_totals, "shard")
        .join(stratum_totals, "stratum")
        .select("shard", "stratum.*", "count", expected.alias("expected_rows"))
        .withColumnRenamed("count", "n_rows")
    )
