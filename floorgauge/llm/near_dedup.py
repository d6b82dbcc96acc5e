"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. ``shingle_weights`` converts each text to a TF-IDF vector, and
``weighted_minhash`` hashes it into LSH bands. ``linking`` verifies texts that share a band using
exact weighted Jaccard similarity. A duplicate class is a connected component of the verified pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.components import replace_with_root
from floorgauge.llm.corpus import text_key, text_or_empty, unique_column_name
from floorgauge.llm.linking import link_texts
from floorgauge.llm.shingle_weights import (
    BUCKET_POSTINGS,
    WeightingConfig,
    build_weighted_vectors,
)
from floorgauge.llm.weighted_minhash import BandingConfig
from floorgauge.sources.scratch import materialize, materialize_from

# Weights are single-precision floats, so allow for rounding error in pairs at the threshold.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, weighting and banding settings for near-duplicate detection."""

    threshold: float = 0.8
    weighting: WeightingConfig = WeightingConfig()
    banding: BandingConfig = BandingConfig()


def find_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bucket_postings: int = BUCKET_POSTINGS,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``class_id``, ``class_size`` and a ``kept`` flag per row.

    The document with the smallest id (nulls last) in each class is kept and provides the class id.
    Words are lowercased runs of letters and digits; a text shorter than the shingle size forms a
    single shingle. Null text is treated as empty. Texts without words match only exact duplicates.
    Duplicate rows count as copies and get the same result, and other columns are ignored. Texts and
    shingles are identified by 64-bit hashes.
    """
    texts = docs.select(
        "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
    )
    doc_metadata = materialize(
        texts.select("doc_id", "text_key", F.octet_length("text").alias("bytes"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    first_doc = F.min(sort_key).alias("first")
    doc_count = F.count("*").alias("size")
    text_stats = materialize(
        doc_metadata.groupBy("text_key").agg(
            first_doc, doc_count, F.max("bytes").alias("bytes")
        )
    )
    text_roots = materialize_from(
        docs.sparkSession,
        lambda: _with_roots(text_stats, texts, similarity, bucket_postings),
    )
    classes = materialize(
        text_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("size").alias("class_size")
        )
    )
    return doc_metadata.join(
        text_roots.select("text_key", "root").join(classes, "root"), "text_key"
    ).select(
        "doc_id",
        "text_key",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class from ``find_duplicate_classes``, leaving the columns unchanged."""
    key_col = unique_column_name(docs, "key")
    canonical_docs = find_duplicate_classes(docs, similarity).filter("kept")
    return (
        docs.withColumn(key_col, F.struct("doc_id", text_key().alias("text_key")))
        .dropDuplicates([key_col])
        .join(
            canonical_docs.select(
                F.struct("doc_id", "text_key").alias(key_col)
            ).distinct(),
            key_col,
            "left_semi",
        )
        .drop(key_col)
    )


def _with_roots(
    text_stats: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    bucket_postings: int,
) -> DataFrame:
    """Add a ``root`` column with the text key of each distinct text's class root."""
    n_texts, n_bytes = text_stats.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    vectors = build_weighted_vectors(
        texts.drop("doc_id"),
        n_texts,
        n_bytes,
        threshold,
        similarity.weighting,
        bucket_postings,
    )
    roots = link_texts(vectors, similarity.banding, threshold)
    return replace_with_root(
        text_stats.withColumn("root", F.col("text_key")), "root", roots
    )
