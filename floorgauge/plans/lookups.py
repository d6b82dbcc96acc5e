"""Lookup joins from log or fact rows to shifts and dimensions.

No join hints are used. Spark broadcasts a dimension that is below the session's broadcast
threshold. Otherwise it shuffles both sides and splits skewed join keys across tasks.
"""

from pyspark.sql import DataFrame

from floorgauge.sources.model import DIM_MACHINE, SHIFT_LOG
from floorgauge.sources.schema import Dimension
from floorgauge.sources.tables import Tables


def with_dimension_key(
    df: DataFrame, tables: Tables, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Add the dimension key and ``attributes``, dropping rows without an exact code match."""
    dim_df = tables[dimension].select(dimension.key, dimension.code, *attributes)
    return df.join(dim_df, dimension.code)


def with_dimension_code(
    df: DataFrame, tables: Tables, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Add the dimension code and ``attributes`` by joining on the dimension key."""
    dim_df = tables[dimension].select(dimension.key, dimension.code, *attributes)
    return df.join(dim_df, dimension.key)


def with_machine_code(child_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the shift's ``machine_code`` to child log rows, even if it is not in the dimension."""
    return child_df.join(
        tables[SHIFT_LOG].select("shift_log_id", "machine_code"), "shift_log_id"
    )


def with_known_machine(
    child_df: DataFrame, tables: Tables, *attributes: str
) -> DataFrame:
    """Filter child log rows to known machines and add the machine code, key and ``attributes``."""
    shifts_df = tables[SHIFT_LOG].select("shift_log_id", "machine_code")
    return child_df.join(
        with_dimension_key(shifts_df, tables, DIM_MACHINE, *attributes), "shift_log_id"
    )
