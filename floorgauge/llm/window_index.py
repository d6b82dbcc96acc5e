"""Benchmark index for a prefix-filtered set similarity join, probed with batches of documents.

Each record is a window of a benchmark item, represented as a set of (shingle, offset) pairs. A
document span of the same length contains the window if enough of those shingles match at the
same offsets. With up to ``slack`` mismatches allowed, at least one of any ``slack + 1`` shingles
must match, so only the rarest ``slack + 1`` are indexed as the record's prefix (Xiao et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from floorgauge.llm.arrays import as_lists, distinct, expand_ranges, slice_by_size
from floorgauge.llm.words import Words

_CANDIDATE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MatchingConfig:
    """Match windows of ``window`` words on at least a ``containment`` fraction of their shingles.

    A shorter item is a single window, and a window shorter than ``shingle`` words is a single
    shingle. A containment of 1 requires an exact match; lower values allow word substitutions.
    """

    window: int = 13
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "a window must hold a shingle, and containment must lie in (0, 1]"
            )


class Windows:
    """Deduplicated windows of benchmark items. Window ``w`` starts at word index ``starts[w]``."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, config: MatchingConfig):
        self.item_ids = item_ids
        self.words = words = Words(texts)
        item_lengths = words.counts[words.owners]
        sizes = np.minimum(item_lengths, config.shingle)
        self.shingle_sizes = np.unique(sizes)
        hashes = np.zeros(len(sizes), np.uint64)
        for size in self.shingle_sizes:
            hashes[sizes == size] = words.shingles(size)[sizes == size]
        self.tokens, unique_hashes = pd.factorize(hashes)
        self.vocabulary = pd.Index(unique_hashes)

        lengths = np.minimum(item_lengths, config.window)
        all_starts = np.flatnonzero(words.remaining() >= lengths)
        window_ids, unique_indices = distinct(words.shingles(config.window)[all_starts])
        self.items = _PostingLists(
            window_ids, words.owners[all_starts], len(unique_indices)
        )
        self.starts = all_starts[unique_indices]
        self.lengths, self.sizes = lengths[self.starts], sizes[self.starts]
        self.n_tokens = self.lengths - self.sizes + 1
        min_matches = np.ceil(config.containment * self.n_tokens - 1e-9).astype(int)
        self.slack = self.n_tokens - np.maximum(min_matches, 1)

    def tokens_in(self, words: Words) -> np.ndarray:
        """Look up the token id for each shingle size and starting word, or -1 if it is unknown."""
        rows = [
            self.vocabulary.get_indexer(words.shingles(size))
            for size in self.shingle_sizes
        ]
        return np.array(rows, np.int64).reshape(len(rows), len(words.owners))


class WindowIndex:
    """An inverted index from prefix tokens to windows, with prefixes chosen by corpus frequency."""

    def __init__(self, windows: Windows, frequencies: np.ndarray):
        self._windows = windows
        offsets = np.arange(windows.n_tokens.max(initial=1))
        # Sort each window's offsets by token frequency, rarest first.
        shape = len(windows.starts), len(offsets)
        self._order = np.empty(shape, np.min_scalar_type(-len(offsets)))
        for chunk in slice_by_size(windows.lengths, _CANDIDATE_BATCH_SIZE):
            tokens = windows.tokens.take(
                windows.starts[chunk, None] + offsets, mode="clip"
            )
            sort_keys = np.where(
                offsets < windows.n_tokens[chunk, None], frequencies[tokens], np.inf
            )
            self._order[chunk] = np.argsort(sort_keys, axis=1, kind="stable")
        window_ids, ranks = expand_ranges(
            np.zeros_like(windows.slack), windows.slack + 1
        )
        prefix_offsets = self._order[window_ids, ranks]
        self._prefixes = _PostingLists(
            windows.tokens[windows.starts[window_ids] + prefix_offsets],
            np.column_stack([window_ids, prefix_offsets]),
            len(windows.vocabulary),
        )

    def probe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, matched word ranges (``hits``) and ``item_ids``."""
        windows, words = self._windows, Words(texts)
        hit_mask = np.zeros(len(words.owners), bool)
        matched_pairs = np.empty(0, np.int64)
        for window_ids, starts in self._occurrences(words):
            hit_mask[expand_ranges(starts, windows.lengths[window_ids])[1]] = True
            for match_indices, item_indices in windows.items.join(window_ids):
                pairs = (
                    words.owners[starts[match_indices]] * len(windows.item_ids)
                    + item_indices
                )
                matched_pairs = np.union1d(matched_pairs, pairs)
        text_indices, item_indices = np.divmod(
            matched_pairs, max(len(windows.item_ids), 1)
        )
        item_ids = as_lists(
            text_indices, len(texts), windows.item_ids.take(item_indices)
        )
        columns = {
            "n_words": words.counts,
            "hits": _word_ranges(words, hit_mask),
            "item_ids": item_ids,
        }
        return pa.record_batch(columns).to_struct_array()

    def _occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching window ids and the word index where each match starts."""
        windows = self._windows
        tokens = self._windows.tokens_in(words)
        token_positions = np.nonzero(tokens >= 0)[1]
        remaining = words.remaining()
        for probe_indices, postings in self._prefixes.join(tokens[tokens >= 0]):
            positions, (window_ids, offsets) = (
                token_positions[probe_indices],
                postings.T,
            )
            # Length filter: the window must fit within the text on both sides of the shared token.
            in_bounds = positions - offsets >= words.first[words.owners[positions]]
            in_bounds &= remaining[positions] + offsets >= windows.lengths[window_ids]
            window_ids, starts = self._within_reach(
                tokens, window_ids[in_bounds], (positions - offsets)[in_bounds]
            )
            is_match = (
                self._missing(words, window_ids, starts) <= windows.slack[window_ids]
            )
            yield window_ids[is_match], starts[is_match]

    def _within_reach(
        self, tokens: np.ndarray, window_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Positional filter: compare tokens rarest first and prune once mismatches exceed slack."""
        windows = self._windows
        slack = windows.slack[window_ids]
        for rank in range(self._order.shape[1]):
            has_token = rank < windows.n_tokens[window_ids]
            offsets = self._order[window_ids, rank] * has_token
            size_indices = np.searchsorted(
                windows.shingle_sizes, windows.sizes[window_ids]
            )
            expected = windows.tokens[windows.starts[window_ids] + offsets]
            slack = slack - (
                has_token & (tokens[size_indices, starts + offsets] != expected)
            )
            window_ids = window_ids[slack >= 0]
            starts = starts[slack >= 0]
            slack = slack[slack >= 0]
        return window_ids, starts

    def _missing(
        self, words: Words, window_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Count each candidate window's mismatched shingles, comparing bytes instead of hashes."""
        windows = self._windows
        lengths = windows.lengths[window_ids]
        doc_words = words.spelled(expand_ranges(starts, lengths)[1])
        window_words = windows.words.spelled(
            expand_ranges(windows.starts[window_ids], lengths)[1]
        )
        cum_mismatches = np.append(0, np.cumsum(pc.not_equal(doc_words, window_words)))
        candidates, offsets = expand_ranges(
            np.cumsum(lengths) - lengths, windows.n_tokens[window_ids]
        )
        is_mismatch = (
            cum_mismatches[offsets + windows.sizes[window_ids][candidates]]
            > cum_mismatches[offsets]
        )
        return np.bincount(candidates, is_mismatch, len(window_ids))


class _PostingLists:
    """Values grouped by integer keys in ``[0, n_keys)``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, n_keys: int):
        self._values = values[np.argsort(keys, kind="stable")]
        self._counts = np.bincount(keys, minlength=n_keys)
        self._starts = np.cumsum(self._counts) - self._counts

    def join(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``keys`` with their matching values, in batches of bounded size."""
        for chunk in slice_by_size(self._counts[keys], _CANDIDATE_BATCH_SIZE):
            key_indices, value_indices = expand_ranges(
                self._starts[keys[chunk]], self._counts[keys[chunk]]
            )
            yield key_indices + chunk.start, self._values[value_indices]


def _word_ranges(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Return the contiguous word ranges selected by ``mask``, as positions within each text."""
    labels = np.where(mask, words.owners, -1)
    starts = np.flatnonzero(mask & (np.diff(labels, prepend=-1) != 0))
    ends = np.flatnonzero(mask & (np.diff(labels, append=-1) != 0)) + 1
    text_indices = words.owners[starts]
    text_offsets = words.first[text_indices]
    ranges = pa.record_batch(
        {"start": starts - text_offsets, "end": ends - text_offsets}
    )
    return as_lists(text_indices, len(words.counts), ranges.to_struct_array())
