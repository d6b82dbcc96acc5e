"""Cross-document line deduplication using only built-in Spark functions.

Lines are reduced to 128-bit hashes, which are range-partitioned and sorted by document and
position. A scan in that order finds the first document containing each line. The result for each
document is a run-length encoded bitmap of lines to keep, so no text is shuffled until it is applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorgauge.llm.corpus import (
    draw,
    let,
    text_key,
    text_or_empty,
    unique_column_name,
    replace_text,
)
from floorgauge.sources.scratch import materialize

MIN_KEY_LENGTH = 10

_WHITESPACE = " \t\n\x0b\x0c\r"
_MAX_DOC_ID = (1 << 63) - 1
_PROBE_RATE = 1 / 64
_MAX_COMMON_LINES = 1_000_000


def dedup_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all rows."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length))


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Build a run-length encoded bitmap of the lines to keep in each document.

    Returns ``doc_id``, ``text_key``, ``n_lines``, ``n_dropped`` and ``keep_runs``, which lists the
    zero-based ``start`` and the ``length`` of each run of kept lines.

    Texts are split on line feeds; a null or empty text counts as one empty line. The deduplication
    key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key has at least
    ``min_length`` code points are kept only in the smallest ``doc_id`` containing that key,
    including any repeats within that document.

    Null ids sort last. Duplicate rows share one bitmap. Different texts with the same id get
    separate bitmaps and are not deduplicated against each other. Other columns are ignored.
    """
    # Materialize because hashing is expensive and range partitioning reads its input twice.
    lines = materialize(_hash_lines(docs, min_length))
    candidates = _prefilter_common_lines(
        lines.filter(F.isnotnull("high")), lines.count()
    )
    hash_window = Window.partitionBy("high", "low").orderBy("precedence")
    first_occurrences = (
        candidates.repartitionByRange("high", "low")
        .sortWithinPartitions("high", "low", "precedence", "position")
        .withColumn("rank", F.rank().over(hash_window))
        .filter("rank = 1")
    )
    # Short lines are always kept, and each document's last line carries its line count.
    short_or_last_lines = lines.filter(
        F.isnull("high") | F.isnotnull("n_lines")
    ).withColumn("position", F.when(F.isnull("high"), F.col("position")))
    return (
        first_occurrences.select(
            "doc_id", "text_key", "position", F.lit(None).alias("n_lines")
        )
        .unionByName(
            short_or_last_lines.select("doc_id", "text_key", "position", "n_lines")
        )
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("n_lines").cast("long").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("kept"),
        )
        .withColumns(
            {
                "n_dropped": F.col("n_lines") - F.size("kept"),
                "keep_runs": _run_length_encode("kept"),
            }
        )
        .drop("kept")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, dropped: str | None = None
) -> DataFrame:
    """Filter the lines of ``text`` by each document's bitmap and update ``n_chars`` if present.

    Rows with no dropped lines are unchanged; if all lines are dropped, the text becomes empty. If
    ``dropped`` is given, the number of removed lines is written to a column of that name.
    """
    bitmap_name = unique_column_name(docs, "bitmap")
    bitmap = F.col(bitmap_name)
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        F.struct("*").alias(bitmap_name)
    )
    join_condition = F.col("doc_id").eqNullSafe(bitmap.doc_id) & (
        text_key() == bitmap.text_key
    )
    # Use a shuffle hash join with the bitmaps as the build side to avoid sorting the texts.
    joined = docs.join(bitmaps_with_drops.hint("shuffle_hash"), join_condition, "left")

    def concat_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            bitmap.keep_runs, lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return F.concat_ws("\n", F.flatten(runs))

    joined = replace_text(
        joined, bitmap.isNotNull(), let(F.split("text", "\n"), concat_kept_lines)
    )
    if dropped:
        joined = joined.withColumn(dropped, F.coalesce(bitmap.n_dropped, F.lit(0)))
    return joined.drop(bitmap_name)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line with its hash (``high``, ``low``), null if the key is too short."""
    texts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.split(text_or_empty(), "\n").alias("lines"),
    ).withColumn("size", F.size("lines"))
    lines = texts.select(
        "doc_id",
        "text_key",
        "size",
        F.posexplode_outer("lines").alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    key = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    meets_min_length = F.length(F.substring("key", 1, min_length)) >= min_length
    return lines.withColumn("key", key).select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias(
            "precedence"
        ),
        "text_key",
        "position",
        F.when(F.col("position") == F.col("size") - 1, F.col("size")).alias("n_lines"),
        F.when(meets_min_length, F.xxhash64("key")).alias("high"),
        F.when(meets_min_length, F.xxhash64(F.lit(1), "key")).alias("low"),
    )


def _prefilter_common_lines(lines: DataFrame, total_lines: int) -> DataFrame:
    """Drop most occurrences of very common lines before the shuffle to avoid partition skew.

    A sample identifies the common lines and a document containing each one. Occurrences in later
    documents cannot be the first, so dropping them saves work without changing the result.
    """
    sample = lines.filter(draw(0, "precedence", "position") < _PROBE_RATE)
    # Requiring a minimum share of the sample limits how many lines qualify, bounding the broadcast.
    min_count = max(3, total_lines * _PROBE_RATE / _MAX_COMMON_LINES)
    common_lines = materialize(
        sample.groupBy("high", "low")
        .agg(F.min("precedence").alias("held_by"), F.count("*").alias("times"))
        .filter(F.col("times") >= min_count)
        .drop("times")
        .limit(_MAX_COMMON_LINES)
    )
    joined = lines.join(F.broadcast(common_lines), ["high", "low"], "left")
    return joined.filter("held_by IS NULL OR precedence <= held_by").drop(
        "held_by", "n_lines"
    )


def _run_length_encode(column: str) -> Column:
    """Run-length encode an ascending array of positions."""
    positions = F.col(column)
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )

    def build_run(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), (end - start + 1).alias("length"))

    return F.zip_with(starts, ends, build_run)
