"""Key-based filtering of large tables, and bitmap comparison of large ID sets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.operators.combine import union_by_name
from floorgauge.sources.scratch import materialize

_MAX_RANGES = 32
# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


class Lookup(NamedTuple):
    rows: DataFrame
    is_broadcast: bool


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize a narrow lookup table and, if small enough, broadcast it to avoid a shuffle."""
    lookup_df = materialize(df)
    is_broadcast = lookup_df.count() <= MAX_BROADCAST_ROWS
    return Lookup(F.broadcast(lookup_df) if is_broadcast else lookup_df, is_broadcast)


class KeySelection:
    """A filter on a DataFrame's distinct keys. The first ``key`` column is an ID or a timestamp.

    ``pick`` combines a semi join, which Spark plans from the keys' actual size, with a few range
    predicates covering the keys. Parquet can then skip most of a table sorted by that column.
    """

    def __init__(self, df: DataFrame, *key: str):
        self.keys = materialize(df.select(*key).dropna().distinct())
        self._in_reach = _range_predicate(self.keys, key[0])

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys."""
        candidates_df = df.filter(self._in_reach)
        return candidates_df.join(self.keys, self.keys.columns, "left_semi").select(
            df.columns
        )


def id_block_of(key: str) -> Column:
    """Return an ID's block index. Each block of 64 consecutive IDs fits in one bitmask."""
    return F.shiftright(key, 6)


def id_bit(key: str) -> str:
    """Return the SQL expression for an ID's bitmask within its block."""
    return f"shiftleft(1L, CAST({key} & 63 AS INT))"


def id_bitmasks(df: DataFrame, key: str, name: str) -> DataFrame:
    """Encode each row's ID as a ``block`` index and a bitmask in the column ``name``."""
    return df.select(
        id_block_of(key).alias("block"), F.expr(f"{id_bit(key)} AS {name}")
    )


def find_missing_ids(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Return the IDs in ``df`` but not in ``reference_df``, shuffling only per-block bitmasks."""
    return (
        union_by_name(
            [id_bitmasks(df, key, "named"), id_bitmasks(reference_df, key, "held")]
        )
        .groupBy("block")
        .agg(F.expr("bit_or(named) & ~coalesce(bit_or(held), 0) AS missing"))
        .filter("missing != 0")
        .selectExpr(
            f"explode(sequence(block * 64, block * 64 + 63)) AS {key}", "missing"
        )
        .filter(f"(missing & {id_bit(key)}) != 0")
        .select(key)
    )


def _range_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a SQL range predicate covering all keys. Timestamps must be whole seconds."""
    values_df = keys_df.select(F.col(column).cast("long").alias("number"))
    bounds = F.min("number"), F.max("number")
    min_key, max_key = values_df.agg(*bounds).first()
    if min_key is None:
        return "false"
    bucket_width = (max_key - min_key) // _MAX_RANGES + 1
    ranges: list[list[int]] = []
    for _, low, high in sorted(
        values_df.groupBy(F.expr(f"number DIV {bucket_width}")).agg(*bounds).collect()
    ):
        if ranges and low - ranges[-1][1] <= bucket_width // 4 + 1:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    data_type = keys_df.schema[column].dataType.simpleString()
    return " OR ".join(
        f"{column} BETWEEN CAST({low}L AS {data_type}) AND CAST({high}L AS {data_type})"
        for low, high in ranges
    )
