"""Benchmark contamination detection using a prefix-filtered set similarity join.

The first pass counts the corpus frequency of each benchmark shingle. Each window's shingles are
ordered by frequency, and the rarest form its prefix. The second pass joins documents to those
prefixes, applies length and position filters, and verifies the remaining candidates word by word.

The benchmark is broadcast to avoid shuffling documents. A benchmark larger than ``block_bytes`` is
joined in blocks of that size, and the per-block results are merged.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.corpus import text_key, text_or_empty, unique_column_name
from floorgauge.llm.window_index import MatchingConfig, WindowIndex, Windows
from floorgauge.llm.words import Words, chunk_slices, map_chunks
from floorgauge.sources.scratch import materialize

MIN_HIT_SHARE = Fraction(1, 20)
BLOCK_BYTES = 8 << 20

_OVERLAP_SCHEMA = (
    "n_words long, hits array<struct<start long, end long>>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    min_share: Fraction = MIN_HIT_SHARE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare each row with ``benchmark`` (item_id, text), adding or replacing five columns.

    - ``n_words``: number of words in the document.
    - ``hits``: word position ranges that match a benchmark window.
    - ``n_hit``: number of words covered by those ranges.
    - ``item_ids``: sorted ids of the matching items, as strings.
    - ``contaminated``: whether at least one word, and at least ``min_share`` of all words, match.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or
    empty document or item has no words. Duplicate documents are each evaluated, duplicate items
    count once, and a null item id is reported as the empty string.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = F.col(overlap_col)
    columns = {
        "n_words": overlap.n_words,
        "hits": F.sort_array(overlap.hits),
        "n_hit": _count_matched_words(overlap),
        "item_ids": F.sort_array(F.array_distinct(overlap.item_ids)),
        "contaminated": _is_contaminated(overlap, min_share),
    }
    return (
        _with_overlaps(docs, overlap_col, benchmark, matching, block_bytes)
        .withColumns(columns)
        .drop(overlap_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchingConfig = MatchingConfig(),
    min_share: Fraction = MIN_HIT_SHARE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the columns unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated = _with_overlaps(docs, overlap_col, benchmark, matching, block_bytes)
    return annotated.filter(~_is_contaminated(F.col(overlap_col), min_share)).drop(
        overlap_col
    )


def _with_overlaps(
    docs: DataFrame,
    overlap_col: str,
    benchmark: DataFrame,
    matching: MatchingConfig,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column of matches from all blocks. Only blocks after the first need a join."""
    probes = (
        _probe(docs, Windows(*block, matching))
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    annotated = docs.withColumn(overlap_col, next(probes))
    extra_matches = [
        materialize(
            docs.select(text_key().alias("text_key"), probe.alias("found"))
            .filter("size(found.hits) > 0")
            .dropDuplicates(["text_key"])
        )
        for probe in probes
    ]
    if not extra_matches:
        return annotated
    extra_col = unique_column_name(annotated, "more")
    array_fields = ("hits", "item_ids")
    combined = (
        reduce(DataFrame.unionByName, extra_matches)
        .groupBy("text_key")
        .agg(
            *(
                F.flatten(F.collect_list(f"found.{field}")).alias(field)
                for field in array_fields
            )
        )
        .select(F.struct("*").alias(extra_col))
    )
    overlap = F.col(overlap_col)
    for field in array_fields:
        existing = F.col(overlap_col)[field]
        overlap = overlap.withField(
            field, F.coalesce(F.concat(existing, F.col(extra_col)[field]), existing)
        )
    joined = annotated.join(combined, text_key() == F.col(extra_col).text_key, "left")
    return joined.withColumn(overlap_col, overlap).drop(extra_col)


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield at least one (ids, texts) block. Only a single-item block can exceed ``max_bytes``."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), text_or_empty()
    ).distinct()
    ids, texts, block_size = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_size = len(item_id) + len(text.encode())
        if texts and block_size + item_size > max_bytes:
            yield pa.array(ids, pa.string()), pa.array(texts, pa.string())
            ids, texts, block_size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_size += item_size
    yield pa.array(ids, pa.string()), pa.array(texts, pa.string())


def _probe(docs: DataFrame, windows: Windows) -> Column:
    index = WindowIndex(windows, _token_frequencies(docs, windows))

    def find_overlaps(texts: pa.Array) -> pa.Array:
        return map_chunks(index.probe, texts)

    return F.arrow_udf(find_overlaps, _OVERLAP_SCHEMA)(text_or_empty())


def _token_frequencies(docs: DataFrame, windows: Windows) -> np.ndarray:
    vocab_size = len(windows.vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                tokens = windows.tokens_in(Words(batch["text"][chunk]))
                np.add.at(counts, tokens[tokens >= 0], 1)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_tokens, "token long, times long"
    )
    tokens, counts = partial_counts.groupBy("token").sum("times").toArrow().columns
    return np.bincount(tokens.to_numpy(), counts.to_numpy(), vocab_size)


def _count_matched_words(overlap: Column) -> Column:
    def merge_hit(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc.end, hit.end)
        word_count = acc.words + end - F.greatest(acc.end, hit.start)
        return F.struct(word_count.alias("words"), end.alias("end"))

    initial = F.expr("named_struct('words', 0L, 'end', 0L)")
    return F.aggregate(
        F.sort_array(overlap.hits), initial, merge_hit, lambda acc: acc.words
    )


def _is_contaminated(overlap: Column, min_share: Fraction) -> Column:
    scaled_threshold = F.greatest(overlap.n_words * min_share.numerator, F.lit(1))
    return _count_matched_words(overlap) * min_share.denominator >= scaled_threshold
