"""Duplicate key and row detection, optimised for tables with few duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.selection import id_bit, id_block_of, materialize_lookup
from floorgauge.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its ``row_count``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Like ``find_duplicate_keys`` for a single integer column, but without shuffling every id.

    Each block of 64 ids is aggregated into a bitmask. Only blocks with more rows than set bits are
    checked for duplicates.
    """
    block = id_block_of(id_column)
    mask = f"bit_or({id_bit(id_column)})"
    blocks = df.groupBy(block.alias("_block")).agg(
        F.expr(f"count(*) > bit_count({mask}) _over")
    )
    candidate_blocks = materialize_lookup(blocks.filter("_over")).rows
    candidates = df.join(candidate_blocks, block == F.col("_block"), "left_semi")
    return find_duplicate_keys(candidates, [id_column])


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    Only hashes are shuffled to find the candidates, leaving few rows for an exact comparison.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = materialize(find_duplicate_keys(hashed, ["_hash"]))
    return materialize(
        hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
    )


def find_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return rows matching a lower-id row on all other columns, with the lowest id as ``first_id``."""
    columns = [name for name in df.columns if name != id_column]
    candidates = find_duplicate_candidates(df, columns).withColumn(
        "_content", F.struct(*columns)
    )
    first_ids = materialize(
        candidates.groupBy("_content").agg(F.min(id_column).alias("first_id"))
    )
    return (
        candidates.join(first_ids, "_content")
        .filter(f"{id_column} != first_id")
        .drop("_content")
    )
