"""Secret detection using regex patterns and a statistical randomness score.

Regexes detect secrets with a known format. Other secrets are detected with two second-order
character Markov models, one for random strings and one for ordinary words and identifiers. A long
token is flagged if the log-likelihood ratio strongly favors the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.arrays import as_lists, expand_ranges
from floorgauge.llm.corpus import (
    let,
    sample_texts,
    text_or_empty,
    unique_column_name,
    replace_text,
)
from floorgauge.llm.words import (
    Words,
    build_translation_table,
    chunk_slices,
    map_chunks,
)
from floorgauge.sources.scratch import scratch_scope


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags capture ``group`` of ``regex`` if it has at least ``min_length`` characters.

    ``hint`` is a cheap prefilter regex. It must match every text that contains such a secret.
    """

    kind: str
    regex: str
    hint: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
PATTERNS = (
    SecretPattern(
        "assign", _ASSIGNMENT + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ASSIGNMENT, 2, 6
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretPattern("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)
RANDOM_KIND = "random"
KINDS = (*(pattern.kind for pattern in PATTERNS), RANDOM_KIND)

_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_TOKEN_ALPHABET = build_translation_table(
    _TOKEN_CHARACTERS, fold_case=False, beyond_ascii=False
)
# Maps bytes to symbol ids. Symbol 0 marks the start of a token, and the letters come next.
_BYTE_TO_SYMBOL = np.array(
    [_TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.int32
)
_NUM_SYMBOLS = len(_TOKEN_CHARACTERS) + 1
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"

# Weight of the uniform distribution in each model, keyed by is_secret. It is high for secrets
# because an unseen key format may use any characters.
_UNIFORM_SHARE = {True: 0.5, False: 0.01}
_PSEUDO_COUNT = 16


@dataclass(frozen=True)
class SecretScanner:
    """Log-likelihood ratios for each symbol given the previous two, plus detection thresholds.

    A token is flagged if it has at least ``min_length`` characters, contains a letter, and has a
    mean ratio of at least ``min_ratio``.
    """

    ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 1.5

    def spans(self, text: Column) -> Column:
        """Return the spans of the secrets in ``text``, which must not be null."""

        def find_secrets(texts: pa.Array) -> pa.Array:
            return map_chunks(self._scan, texts)

        return F.arrow_udf(find_secrets, _SPANS_SCHEMA)(text)

    def _scan(self, texts: pa.Array) -> pa.Array:
        spans = sorted([*_pattern_spans(texts), *self._random_spans(texts)])
        text_indices, starts, kinds, ends = np.array(spans, np.int64).reshape(-1, 4).T
        columns = {"kind": pa.array(KINDS).take(kinds), "start": starts, "end": ends}
        return as_lists(
            text_indices, len(texts), pa.record_batch(columns).to_struct_array()
        )

    def _random_spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        tokens = Words(texts, _TOKEN_ALPHABET)
        lengths = tokens.ends - tokens.starts
        candidates = np.flatnonzero(lengths >= self.min_length)
        candidate_indices, trigrams = _transitions(tokens, candidates)
        mean_ratios = (
            np.bincount(candidate_indices, self.ratios[trigrams], len(candidates))
            / lengths[candidates]
        )
        letter_counts = np.bincount(
            candidate_indices,
            trigrams % _NUM_SYMBOLS <= len(string.ascii_letters),
            len(candidates),
        )
        prev_text_idx = None
        for token_idx in candidates[
            (mean_ratios >= self.min_ratio) & (letter_counts > 0)
        ]:
            if (text_idx := tokens.owners[token_idx]) != prev_text_idx:
                prev_text_idx = text_idx
                prev_byte_offset = 0
                start = 0
                content = texts[text_idx].as_buffer()
            byte_offset = tokens.starts[token_idx] - tokens.text_starts[text_idx]
            start += len(content[prev_byte_offset:byte_offset].to_pybytes().decode())
            prev_byte_offset = byte_offset
            yield text_idx, start, KINDS.index(RANDOM_KIND), start + lengths[token_idx]


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column of detected spans, replacing any existing column of that name.

    Each span has a ``kind`` and ``start`` and ``end`` (exclusive) offsets in code points. Spans are
    sorted by start, then by ``KINDS`` order. Each kind is detected independently, so spans of
    different kinds may overlap. Null and empty texts have no spans. Duplicate rows are each scanned.
    """
    return docs.withColumn("secrets", scanner.spans(text_or_empty()))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    ``n_chars`` is updated if present. Rows without secrets, including null texts, are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")

    def redact(text: Column) -> Column:
        def merge_span(acc: Column, span: Column) -> Column:
            prefix = text.substr(acc.end + 1, span.start - acc.end)
            new_pieces = F.when(
                span.start >= acc.end, F.array(prefix, F.lit(placeholder))
            ).otherwise(F.array())
            pieces = F.concat(acc.pieces, new_pieces)
            return F.struct(
                pieces.alias("pieces"), F.greatest(acc.end, span.end).alias("end")
            )

        def finish(acc: Column) -> Column:
            return F.concat_ws("", acc.pieces, F.substr(text, acc.end + 1))

        initial = F.struct(F.array(), F.lit(0)).cast(
            "struct<pieces array<string>, end long>"
        )
        return F.aggregate(spans_col, initial, merge_span, finish)

    scanned = docs.withColumn(spans_col, scanner.spans(text_or_empty()))
    return replace_text(
        scanned, F.size(spans_col) > 0, let(text_or_empty(), redact)
    ).drop(spans_col)


def train_scanner(samples: DataFrame) -> SecretScanner:
    """Fit both models to ``samples`` (text, is_secret), using every token as a training example.

    Unlabeled rows are skipped. With no positive examples, the random model is uniform. With no
    negative examples there is no baseline to compare against, so only regex matches are reported.
    """
    labeled = samples.filter(F.isnotnull("is_secret"))
    transition_counts = (
        labeled.select("is_secret", text_or_empty().alias("text"))
        .mapInArrow(_count_transitions, "is_secret boolean, step long, times long")
        .groupBy("is_secret", "step")
        .sum("times")
        .toArrow()
    )
    labels, trigrams, frequencies = (
        column.to_numpy() for column in transition_counts.columns
    )
    counts = np.zeros((2, _NUM_SYMBOLS**3))
    counts[labels.astype(int), trigrams] = frequencies
    ratios = _log_probabilities(counts[1], True) - _log_probabilities(counts[0], False)
    return SecretScanner((ratios * counts[0].any()).astype(np.float32))


def train_on_corpus(
    docs: DataFrame, max_documents: int = 20_000, seed: int = 0
) -> SecretScanner:
    """Train on a sample of at most ``max_documents`` documents, weakly labeled by the regexes.

    Regex matches are positive examples, and documents with no match are negative examples.
    """
    matches = F.concat(*map(_matched_values, PATTERNS))
    with scratch_scope():
        sample = sample_texts(docs, docs, max_documents, seed).withColumn(
            "matches", matches
        )
        is_secret = F.size("matches") > 0
        text = F.when(is_secret, F.array_join("matches", " ")).otherwise(F.col("text"))
        return train_scanner(
            sample.select(text.alias("text"), is_secret.alias("is_secret"))
        )


def _matched_values(pattern: SecretPattern) -> Column:
    values = F.regexp_extract_all("text", F.lit(pattern.regex), pattern.group)
    return F.filter(values, lambda value: F.length(value) >= pattern.min_length)


def _pattern_spans(texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    for kind_idx, pattern in enumerate(PATTERNS):
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            for match in re.finditer(pattern.regex, texts[text_idx].as_py(), re.ASCII):
                start, end = match.span(pattern.group)
                if end - start >= pattern.min_length:
                    yield text_idx, start, kind_idx, end


def _transitions(tokens: Words, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each character, return its token's index in ``selected`` and the trigram id ending at it."""
    token_indices, offsets = expand_ranges(
        tokens.starts[selected], (tokens.ends - tokens.starts)[selected]
    )
    current, prev1, prev2 = (
        _BYTE_TO_SYMBOL[tokens.data[offsets - lag]] for lag in range(3)
    )
    return (
        token_indices,
        (prev2 * (prev1 > 0) * _NUM_SYMBOLS + prev1) * _NUM_SYMBOLS + current,
    )


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_SYMBOLS**3), np.int64)
    for batch in batches:
        for label, label_counts in zip((False, True), counts):
            texts = batch["text"].filter(pc.equal(batch["is_secret"], label))
            for chunk in chunk_slices(texts):
                tokens = Words(texts[chunk], _TOKEN_ALPHABET)
                trigrams = _transitions(tokens, np.arange(len(tokens.starts)))[1]
                label_counts += np.bincount(trigrams, minlength=len(label_counts))
    labels, trigrams = np.nonzero(counts)
    yield pa.record_batch(
        {"is_secret": labels == 1, "step": trigrams, "times": counts[labels, trigrams]}
    )


def _log_probabilities(counts: np.ndarray, is_secret: bool) -> np.ndarray:
    """Return transition log probabilities, smoothing each n-gram order toward the next lower one."""
    trigram_counts = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    estimate = uniform = 1 / _NUM_SYMBOLS
    for ngram_counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        estimate = (ngram_counts + _PSEUDO_COUNT * estimate) / (total + _PSEUDO_COUNT)
    uniform_weight = _UNIFORM_SHARE[is_secret]
    return np.log((1 - uniform_weight) * estimate + uniform_weight * uniform).ravel()
