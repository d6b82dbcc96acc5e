"""Language identification using word frequencies with character n-gram backoff.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest in-vocabulary character n-grams, backing off from
5-grams to unigrams. The predicted language is the one with the highest total score over all words
in the text (Jauhiainen et al., 2016).

Training counts words across all labelled documents, then extracts n-grams once per distinct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.arrays import distinct, expand_ranges, run_starts
from floorgauge.llm.corpus import text_or_empty
from floorgauge.llm.words import (
    CHUNK_BYTES,
    chunk_slices,
    hash_spans,
    joined_bytes,
    map_chunks,
    padded,
    unicode_words,
)
from floorgauge.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# N-gram orders in backoff sequence. Order 0 represents the whole word.
_NGRAM_ORDERS = (0, 5, 4, 3, 2, 1)
_CHUNK_LETTERS = CHUNK_BYTES // 4


@dataclass(frozen=True)
class LanguageModel:
    """Model entries sorted by feature. Gains are log frequencies relative to unseen features."""

    languages: tuple[str, ...]
    features: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for ``text``, which must not be null."""

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _Scorer(self)
            for texts in batches:
                yield map_chunks(scorer.identify, texts)

        return F.arrow_udf(predict_batches, "lang_pred string, score double")(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, adding or replacing the ``lang_pred`` and ``score`` columns.

    The score is the predicted language's normalized likelihood, from 0 to 1. Ties go to the first
    language by name. The result is ``und`` with score 0 if the text is null or has no letters, or
    if the model has no languages. Duplicate rows each get a prediction.
    """
    prediction = model.predict(text_or_empty())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def train_language_model(
    docs: DataFrame, min_share: float = 2e-6, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model on the ``text`` of all rows with a non-null ``lang``.

    Keeps the ``max_entries`` most frequent words and n-grams whose relative frequency, per language
    and n-gram order, is at least ``min_share``. Rarer words are handled by backoff.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        "lang", text_or_empty().alias("text")
    )
    word_counts = (
        labelled.mapInArrow(_count_words, "lang string, word binary, times long")
        .groupBy("lang", "word")
        .agg(F.sum("times").alias("times"))
    )
    with scratch_scope():
        feature_counts = materialize(
            word_counts.mapInArrow(
                _count_features, "lang string, kind long, feature long, times long"
            )
            .groupBy("lang", "kind", "feature")
            .agg(F.sum("times").alias("times"))
        )
        totals = materialize(
            feature_counts.groupBy("lang", "kind").agg(F.sum("times").alias("total"))
        )
        entries = (
            feature_counts.join(totals, ["lang", "kind"])
            .select("feature", "lang", (F.col("times") / F.col("total")).alias("share"))
            .where(F.col("share") >= min_share)
            .orderBy(F.desc("share"), "feature", "lang")
            .limit(max_entries)
            .toArrow()
            .sort_by("feature")
        )
    languages = pc.unique(entries["lang"]).sort()
    return LanguageModel(
        tuple(languages.to_pylist()),
        entries["feature"].to_numpy(),
        pc.index_in(entries["lang"], languages).to_numpy(),
        np.log(entries["share"].to_numpy() / (min_share / 2)).astype(np.float32),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = []
            for chunk in chunk_slices(texts):
                words = unicode_words(texts[chunk], digits=False)
                codes, unique_indices = distinct(words.hashes())
                unique_words = words.spelled(unique_indices).cast(pa.binary())
                partial_counts.append(
                    pa.table({"word": unique_words, "times": np.bincount(codes)})
                )
            totals = _sum_counts(pa.concat_tables(partial_counts))
            yield from totals.add_column(
                0, "lang", pa.repeat(lang, len(totals))
            ).to_batches()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.Table] = []
    for batch in batches:
        for chunk in chunk_slices(batch["word"]):
            rows = batch[chunk]
            padded_words = _PaddedWords(batch["word"][chunk])
            for order in _NGRAM_ORDERS:
                row_indices, features = padded_words.features(
                    np.arange(len(rows)), order
                )
                columns = {
                    "lang": rows["lang"].take(row_indices),
                    "kind": np.full(len(row_indices), order),
                    "feature": features,
                    "times": rows["times"].take(row_indices),
                }
                pending.append(_sum_counts(pa.table(columns)))
        if sum(map(len, pending)) > _CHUNK_LETTERS:
            yield from _sum_counts(pa.concat_tables(pending)).to_batches()
            pending.clear()
    if pending:
        yield from _sum_counts(pa.concat_tables(pending)).to_batches()


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum the last column, ``times``, grouping by all other columns."""
    groups = counts.group_by(counts.column_names[:-1], use_threads=False)
    return groups.aggregate([("times", "sum")]).rename_columns(counts.column_names)


class _PaddedWords:
    """Words padded with a space on each side and indexed by character."""

    def __init__(self, words: pa.Array):
        space_padded = pc.binary_join_element_wise(
            b"", words.cast(pa.binary()), b"", b" "
        )
        content, offsets = joined_bytes(space_padded)
        self._data = padded(content)
        self._characters = np.flatnonzero((self._data & 0xC0) != 0x80)
        bounds = np.searchsorted(self._characters, offsets)
        self._first = bounds[:-1]
        self._lengths = np.diff(bounds)

    def features(
        self, word_indices: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (positions in ``word_indices``, hashes) for the features of the given order."""
        lengths = self._lengths[word_indices]
        sizes = np.full_like(lengths, order) if order else lengths
        positions, starts = expand_ranges(
            self._first[word_indices], np.maximum(lengths - sizes + 1, 0)
        )
        bounds = self._characters[starts], self._characters[starts + sizes[positions]]
        # XOR with the order to distinguish a short word from an n-gram with the same characters.
        return positions, hash_spans(self._data, *bounds).view(np.int64) ^ order


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._first = run_starts(model.features)
        self._entries = np.diff(self._first, append=len(model.features))
        self._index = pd.Index(model.features[self._first])
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._width = max(len(model.languages), 1)

    def identify(self, texts: pa.Array) -> pa.Array:
        words = unicode_words(texts, digits=False)
        codes, unique_indices = distinct(words.hashes())
        gains = self._word_gains(words.spelled(unique_indices))
        totals = np.array(
            [np.bincount(words.owners, row[codes], len(texts)) for row in gains]
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letters & bool(self._model.languages)
        predicted = np.where(
            is_scorable, totals.argmax(axis=0), len(self._model.languages)
        )
        score = is_scorable / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [self._names.take(predicted), score], ["lang_pred", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a gain matrix with one row per language and one column per word."""
        padded_words = _PaddedWords(words)
        gains = np.zeros((self._width, len(words)))
        unscored = np.arange(len(words))
        for order in _NGRAM_ORDERS:
            positions, features = padded_words.features(unscored, order)
            feature_ids = self._index.get_indexer(features)
            positions = positions[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(positions, minlength=len(unscored))
            match_indices, entries = expand_ranges(
                self._first[feature_ids], self._entries[feature_ids]
            )
            cells = (
                self._model.language_numbers[entries],
                unscored[positions[match_indices]],
            )
            np.add.at(
                gains,
                cells,
                self._model.gains[entries] / match_counts[positions[match_indices]],
            )
            unscored = unscored[match_counts == 0]
        return gains
