"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one text and cannot contribute to an overlap, so a vector stores just
the shared shingles and sums the rest into one ``private`` weight. This preserves weighted Jaccard
similarity, and a text whose weight is mostly private can be ruled out early as a near duplicate.

The texts are never shuffled. Their postings are shuffled in packed blocks: first by shingle to
compute document frequencies, and then, for shared shingles only, by text to compute weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from floorgauge.llm.arrays import as_lists, combine_hashes, distinct, mix64, run_starts
from floorgauge.llm.corpus import draw, checkpoint_and_clean_shuffles
from floorgauge.llm.words import chunk_slices, unicode_words
from floorgauge.operators.combine import union_by_name

# Target number of postings a task holds in memory at a time.
BUCKET_POSTINGS = 1_000_000

# The postings are several times the size of the corpus, so they are counted in this many slices.
# Each slice costs one scan and frees its shuffle files before the next begins.
_SLICES = 2
_BYTES_PER_WORD = 6
_PROBE_RATE = 1 / 128
_MAX_COMMON_SHINGLES = 1_000_000
# Sentinel shingle with one posting per text, holding the sum of that text's term frequencies.
_TOTAL = 0

_BLOCK_SCHEMA = "bucket int, shingle binary, text binary, tf binary, df binary"
_POSTING_DTYPES = (np.uint64, np.uint64, np.float32, np.float32)
_VECTOR_SCHEMA = (
    "text_key long, shared double, private double, "
    "shingles array<long>, weights array<float>, dfs array<float>"
)


@dataclass(frozen=True)
class WeightingConfig:
    """A shingle of ``words`` words has weight ``(1 + ln tf) * (1 + ln((1 + n_texts) / (1 + df)))``.

    The IDF is floored at ``idf_floor`` times the IDF of a unique shingle. Otherwise the shingles
    shared by a large near-duplicate cluster would get too little weight for it to be detected.
    """

    words: int = 5
    idf_floor: float = 2 / 3

    def idf(self, df: np.ndarray | float, n_texts: int) -> np.ndarray:
        raw_idf, unique_idf = (
            1 + np.log((1 + n_texts) / (1 + count)) for count in (df, 1)
        )
        return np.maximum(raw_idf, self.idf_floor * unique_idf)


class _Postings(NamedTuple):
    """Columnar postings with one entry per (shingle, text) pair. ``tf`` is already log-scaled."""

    shingle: np.ndarray
    text: np.ndarray
    tf: np.ndarray
    df: np.ndarray


def build_weighted_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    min_shared: float,
    weighting: WeightingConfig = WeightingConfig(),
    bucket_postings: int = BUCKET_POSTINGS,
) -> DataFrame:
    """Build a vector for each distinct text whose shared weight fraction is at least ``min_shared``.

    ``texts`` (text_key, text) contains ``n_texts`` distinct texts totaling ``n_bytes`` bytes.
    Duplicates count once. Each vector has the hashes of its shared ``shingles`` in ascending order,
    their ``weights`` and ``dfs``, the sum of those weights (``shared``), and the ``private`` weight.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, slice_buckets = (
        n_partitions * (size // (_BYTES_PER_WORD * bucket_postings * n_partitions) + 1)
        for size in (n_bytes, n_bytes // _SLICES)
    )
    # Very common shingles are hot keys that would skew their buckets. Their postings are salted by
    # text key, bypass the frequency filters, and are counted in a separate aggregation.
    hot_keys = _common_shingles(texts, n_bytes, weighting.words)

    def emit_postings(
        slice_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for postings in _iter_postings(batches, weighting.words):
            salt = postings.text * (hot_keys.get_indexer(postings.shingle) >= 0)
            hashes, slice_ids = np.divmod(
                mix64(postings.shingle ^ salt), np.uint64(_SLICES)
            )
            selected = np.flatnonzero(slice_ids == slice_id)
            yield _pack_postings(
                _filter_postings(postings, selected), hashes[selected], slice_buckets
            )

    def count_postings(blocks: pa.Table) -> pa.Table:
        postings = _unpack_postings(blocks)
        is_hot_key = hot_keys.get_indexer(postings.shingle) >= 0
        postings = _filter_postings(
            postings, is_hot_key | _is_repeated(postings.shingle)
        )
        # Deduplicate postings emitted by copies of the same text in different partitions.
        postings = _filter_postings(
            postings,
            np.sort(distinct(combine_hashes(postings.shingle, postings.text))[1]),
        )
        codes = distinct(postings.shingle)[0]
        postings = postings._replace(df=np.bincount(codes)[codes])
        postings = _filter_postings(
            postings, (postings.df > 1) | (hot_keys.get_indexer(postings.shingle) >= 0)
        )
        return pa.table(_pack_postings(postings, postings.text, buckets))

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        """Group by bucket, spreading buckets evenly over tasks to avoid hash partitioning skew."""
        return blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")

    posting_slices = (
        texts.mapInArrow(partial(emit_postings, slice_id), _BLOCK_SCHEMA)
        for slice_id in range(_SLICES)
    )
    shared = union_by_name(
        checkpoint_and_clean_shuffles(
            group_by_bucket(blocks).applyInArrow(count_postings, _BLOCK_SCHEMA)
        )
        for blocks in posting_slices
    )
    hot_doc_freqs = _document_frequencies(shared, hot_keys)

    def compute_weights(blocks: pa.Table) -> pa.Table:
        postings = _unpack_postings(blocks)
        indices = hot_keys.get_indexer(postings.shingle)
        postings = postings._replace(
            df=np.where(indices >= 0, hot_doc_freqs[indices], postings.df)
        )
        return _build_vectors(postings, n_texts, min_shared, weighting)

    return checkpoint_and_clean_shuffles(
        group_by_bucket(shared).applyInArrow(compute_weights, _VECTOR_SCHEMA)
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[_Postings]:
    """Yield postings for a partition's distinct texts. A text with too few words is one shingle."""
    for chunk in _distinct_chunks(batches):
        words = unicode_words(chunk["text"])
        keys = chunk["text_key"].to_numpy().view(np.uint64)
        is_complete = (
            words.remaining() >= np.minimum(words.counts, shingle_size)[words.owners]
        )
        shingles = words.shingles(shingle_size)[is_complete]
        text_indices = words.owners[is_complete]
        codes, unique_indices = distinct(combine_hashes(shingles, keys[text_indices]))
        shingles = shingles[unique_indices]
        text_indices = text_indices[unique_indices]
        tf = 1 + np.log(np.bincount(codes), dtype=np.float32)
        totals = np.bincount(text_indices, tf, len(keys)).astype(np.float32)
        tf = np.append(tf, totals)
        shingles = np.append(shingles, np.full_like(keys, _TOTAL))
        yield _Postings(
            shingles, np.append(keys[text_indices], keys), tf, np.zeros_like(tf)
        )


def _distinct_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            keys = batch["text_key"][chunk].tolist()
            if unseen := {key: row for row, key in enumerate(keys) if key not in seen}:
                seen.update(unseen)
                yield batch[chunk].take(list(unseen.values()))


def _common_shingles(texts: DataFrame, n_bytes: int, shingle_size: int) -> pd.Index:
    """Find frequent shingles by sampling. The result affects only partitioning, never counts."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _iter_postings(batches, shingle_size):
            yield pa.record_batch({"shingle": postings.shingle.view(np.int64)})

    min_count = max(4, n_bytes / _BYTES_PER_WORD * _PROBE_RATE / _MAX_COMMON_SHINGLES)
    sample = texts.where(draw(0, "text_key") < _PROBE_RATE).mapInArrow(
        emit_shingles, "shingle long"
    )
    frequent = sample.groupBy("shingle").count().where(F.col("count") >= min_count)
    hashes = frequent.limit(_MAX_COMMON_SHINGLES).toArrow()["shingle"].to_numpy()
    return pd.Index(np.union1d(hashes, [_TOTAL]).view(np.uint64))


def _document_frequencies(blocks: DataFrame, shingles: pd.Index) -> np.ndarray:
    def count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(shingles), np.int64)
        for batch in batches:
            indices = shingles.get_indexer(_decode_column(batch, "shingle", np.uint64))
            doc_freqs += np.bincount(indices[indices >= 0], minlength=len(doc_freqs))
        yield pa.record_batch(
            {"place": np.flatnonzero(doc_freqs), "df": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = blocks.select("shingle").mapInArrow(
        count_postings, "place long, df long"
    )
    indices, sums = partial_counts.groupBy("place").sum("df").toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), len(shingles))


def _build_vectors(
    postings: _Postings, n_texts: int, min_shared: float, weighting: WeightingConfig
) -> pa.Table:
    totals = _filter_postings(postings, postings.shingle == _TOTAL)
    postings = _filter_postings(
        postings, (postings.shingle != _TOTAL) & (postings.df > 1)
    )
    text_indices = pd.Index(totals.text).get_indexer(postings.text)
    weights = (postings.tf * weighting.idf(postings.df, n_texts)).astype(np.float32)
    sum_by_text = partial(np.bincount, text_indices, minlength=len(totals.text))
    shared = sum_by_text(weights).astype(float)
    private_tf = totals.tf - sum_by_text(postings.tf)
    # A shingle's term frequency is at least 1, so anything well below that is rounding error.
    private = np.where(private_tf > 0.5, private_tf, 0.0) * weighting.idf(1, n_texts)
    is_candidate = (shared > 0) & (shared >= min_shared * (shared + private))
    selected = np.flatnonzero(is_candidate[text_indices])
    selected = selected[
        np.lexsort((postings.shingle[selected].view(np.int64), text_indices[selected]))
    ]
    collect_by_text = partial(as_lists, text_indices[selected], len(is_candidate))
    columns = {
        "text_key": totals.text.view(np.int64),
        "shared": shared,
        "private": private,
        "shingles": collect_by_text(postings.shingle[selected].view(np.int64)),
        "weights": collect_by_text(weights[selected]),
        "dfs": collect_by_text(postings.df[selected].astype(np.float32)),
    }
    return pa.table(columns).filter(is_candidate)


def _is_repeated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pd.Index(duplicates[run_starts(duplicates)]).get_indexer(values) >= 0


def _filter_postings(postings: _Postings, indexer: np.ndarray) -> _Postings:
    return _Postings(*(column[indexer] for column in postings))


def _pack_postings(
    postings: _Postings, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Serialize postings into binary columns, with one row per non-empty hash bucket."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    columns = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
    for name, dtype, column in zip(postings._fields, _POSTING_DTYPES, postings):
        values = column[order].astype(dtype, copy=False)
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack_postings(blocks: pa.Table) -> _Postings:
    return _Postings(
        *map(partial(_decode_column, blocks), _Postings._fields, _POSTING_DTYPES)
    )


def _decode_column(
    blocks: pa.Table | pa.RecordBatch, name: str, kind: type
) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[name].to_pylist()), kind)
