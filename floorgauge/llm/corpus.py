"""Corpus table readers and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.sources.scratch import checkpoint, materialize

_SAMPLE_HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_key() -> Column:
    """Return a 64-bit content hash of the ``text`` column."""
    return F.xxhash64(text_or_empty())


def draw(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that is deterministic across runs and retries."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it inside an array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def replace_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace ``text`` in rows matching ``condition``, updating ``n_chars`` if present."""
    df = df.withColumn("text", F.when(condition, new_text).otherwise(F.col("text")))
    if "n_chars" not in df.columns:
        return df
    length = F.length("text").cast(df.schema["n_chars"].dataType)
    return df.withColumn(
        "n_chars", F.when(condition, length).otherwise(F.col("n_chars"))
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files.

    Spark would otherwise keep those files on disk until garbage collection runs.
    """
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def sample_texts(
    docs: DataFrame, ids: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``limit`` documents from ``ids``, counting ``copies`` per ``text``.

    The sample is materialized because model fitting reads it more than once.
    """
    ids = ids.select("doc_id", draw(seed, "doc_id").alias("draw")).dropna()
    # Prefilter so the final sort stays small regardless of the partition count.
    candidate_ids = ids.filter(F.col("draw") * ids.count() < 2 * limit).distinct()
    sampled_ids = candidate_ids.orderBy("draw", "doc_id").limit(limit).select("doc_id")
    return materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
