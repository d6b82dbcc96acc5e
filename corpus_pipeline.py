"""Pipeline that cleans raw documents and packs them into training sequences.

Toxicity filtering runs first, so deduplication never picks a toxic document as the copy to keep.
Duplicate lines, near duplicates and benchmark contamination are then removed, and the remaining
documents are packed. Each stage takes ``(spark, docs, folder)``, where ``folder`` contains the
corpus tables.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from floorgauge.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from floorgauge.llm.corpus import read_table
from floorgauge.llm.tokens import Tokenizer
from floorgauge.session import build_session
from floorgauge.sources.files import Folder
from floorgauge.sources.scratch import materialize_from, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    model = toxicity.train_from_labels(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove lines that appear in an earlier document. Documents that become empty are kept."""
    return line_dedup.dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which at least 5% of the content matches the ``benchmark`` table."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all document tokens into training sequences."""
    return packing.pack_documents(docs, Tokenizer.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``folder`` and return the packing plan.

    Each stage is materialized as Parquet and read back by the next. With ``output``, results are
    kept in ``<output>/<stage name>``, and an interrupted run resumes after the last completed
    stage. Otherwise they go to scratch storage, where each is deleted once the next is written.
    """

    def run_stages(stages: list[tuple[str, Callable]]) -> DataFrame:
        if not stages:
            return read_table(spark, folder, "documents")
        *upstream_stages, (name, stage) = stages

        def build() -> DataFrame:
            return stage(spark, run_stages(upstream_stages), folder)

        if output is None:
            return materialize_from(spark, build)
        return _read_or_build_table(spark, f"{output}/{name}", build)

    return run_stages(STAGES)


def _read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, building it if missing. If it is incomplete, use ``<path>_retry`` instead."""
    if not Folder(spark, path).exists():
        with scratch_scope():
            build().write.parquet(path)
    elif not Folder(spark, path).holds("_SUCCESS"):
        return _read_or_build_table(spark, f"{path}_retry", build)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    run(build_session(), **vars(parser.parse_args()))
