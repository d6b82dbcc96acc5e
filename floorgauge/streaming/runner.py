"""Run streaming jobs that commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorgauge.operators.combine import run_concurrently
from floorgauge.sources.schema import Table
from floorgauge.sources.scratch import scratch_dir, scratch_scope
from floorgauge.sources.tables import Source, Tables, open_tables
from floorgauge.sources.warehouse import Transaction, Snapshot, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job.

    ``transform`` takes the source tables, with ``inputs`` replaced by streams, and returns one
    stream. ``apply`` writes a micro-batch in a transaction, and also receives the static tables.
    """

    name: str
    inputs: tuple[Table, ...]
    transform: Callable[[Tables], DataFrame]
    apply: Callable[[Transaction, DataFrame, Tables], None]

    def start(
        self,
        warehouse: Warehouse,
        source: Source,
        landing: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files under ``<landing>/<table>/``, resuming from the checkpoint.

        Without a trigger ``interval`` such as ``"1 minute"``, the query stops after catching up.
        ``max_files`` limits the number of files per input in each micro-batch.
        """
        spark = warehouse.spark
        streams = {
            table: _read_stream(spark, landing, table, max_files)
            for table in self.inputs
        }
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(open_tables(spark, source).with_views(streams))
            .writeStream.option(
                "checkpointLocation", f"{warehouse.root}/_streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(partial(self.commit, warehouse, source))
            .start()
        )

    def commit(
        self, warehouse: Warehouse, source: Source, batch: DataFrame, batch_id: int
    ) -> None:
        """Atomically commit a micro-batch and its id, skipping it if already committed."""
        last_committed_id = warehouse.snapshot().marks.get(self.name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than {warehouse.root}"
            )
        if batch_id == last_committed_id:
            return
        with scratch_scope(), warehouse.update() as transaction:
            self.apply(transaction, batch, open_tables(warehouse.spark, source))
            transaction.marks[self.name] = batch_id

    def replay(
        self, spark: SparkSession, source: Source, num_batches: int = 3
    ) -> Snapshot:
        """Replay a source into a temporary warehouse, restarting the query for each batch."""
        tables = open_tables(spark, source)
        warehouse = Warehouse(spark)
        with scratch_scope():
            landing = scratch_dir(spark, "landing")
            for _ in _write_landing_batches(tables, self.inputs, landing, num_batches):
                self.start(warehouse, tables, landing).awaitTermination()
        return warehouse.snapshot()


def _read_stream(
    spark: SparkSession, landing: str, table: Table, max_files: int | None
) -> DataFrame:
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "3650d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing}/{table.name}")


def _write_landing_batches(
    tables: Tables, inputs: Sequence[Table], landing: str, num_batches: int
) -> Iterator[None]:
    """Write rows to the landing folder in batches ordered by arrival time, yielding after each.

    The arrival time is a table's last column. Rows where it is null go in the last batch.
    """

    def read_with_arrival(table: Table) -> DataFrame:
        arrival = F.expr(f"coalesce(double({table.columns[-1]}), double('inf'))")
        return tables[table].withColumn("arrival", arrival)

    def write_batch(table: Table, batch_id: int, lower: float, upper: float) -> None:
        df = read_with_arrival(table).filter(
            (F.col("arrival") > lower) & (F.col("arrival") <= upper)
        )
        df.drop("arrival").write.parquet(f"{landing}/{table.name}/{batch_id}")

    first_df = read_with_arrival(inputs[0])
    quantiles = first_df.approxQuantile(
        "arrival", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    for batch_id, bounds in enumerate(
        pairwise([float("-inf"), *quantiles, float("inf")])
    ):
        run_concurrently(
            first_df.sparkSession,
            [partial(write_batch, table, batch_id, *bounds) for table in inputs],
        )
        yield
