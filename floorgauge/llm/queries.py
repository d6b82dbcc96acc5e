"""Queries that run each operator with its production settings on a folder of corpus tables.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``conversations``. Results use
digests in place of texts and lists, which makes two runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from floorgauge.llm.corpus import read_table, text_or_empty
from floorgauge.llm.tokens import Tokenizer

SHARDS = 40
# Storage overhead per document, excluding its text.
_RECORD_BYTES = 16


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A quarter are ``held_out`` from training for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(2, of=4)
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render each conversation, and return it with its training spans."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards balanced by row count, with each document's size and checksum.

    ``grown_shard`` is null because adding a shard recomputes all shard boundaries.
    """
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    with_counts = docs.withColumn(
        "n_lines", F.size(F.split(text_or_empty(), "\n")).cast("long")
    )
    deduped = line_dedup.apply_bitmaps(
        with_counts, line_dedup.build_keep_bitmaps(docs), dropped="n_dropped"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _digest(text_or_empty(), "kept_sha256")
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), Tokenizer.load()
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return near_dedup.find_duplicate_classes(
        read_table(spark, folder, "documents")
    ).drop("text_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ","), "items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets. The counts and digest cover only regex matches."""
    docs = read_table(spark, folder, "documents")
    scanned = secret_scan.scan_secrets(docs, secret_scan.train_on_corpus(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    return scanned.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _digest(serialize_spans(filter_spans(*kinds)), "base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics and its base and current policy results."""
    metrics = quality.build_quality_metrics(read_table(spark, folder, "documents"))
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failed_bits"))).alias("base_failed"),
        "kept",
        "policy_version",
        "failed_bits",
        "failed_rules",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(name)
