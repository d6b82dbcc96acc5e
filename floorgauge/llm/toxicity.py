"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning.

Moderation confirms toxic documents but seldom clean ones, so the classifier is trained only on
confirmed positives and unlabelled text. The unlabelled text is toxic at a known rate, the class
prior, so its negative-class loss can be corrected by subtracting the contribution of the
positives. The corrected loss is constrained to be non-negative, which prevents the model from
overfitting its training examples (Kiryo et al., 2017).

Spark selects the features (words, stems and suffixes) that are over-represented in the positives,
NumPy fits their weights, and each full text is then scored in its partition, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.arrays import distinct, expand_ranges
from floorgauge.llm.corpus import sample_texts, text_key, text_or_empty
from floorgauge.llm.words import chunk_slices, hash_spans, map_chunks, unicode_words
from floorgauge.sources.scratch import scratch_scope

THRESHOLD = 0.3

_STEM_BYTES = range(3, 11)
_SUFFIX_BYTES = range(3, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first four limit the data collected to the driver.

    ``max_entries`` caps the number of (sampled document, feature) pairs. A feature (cue) must be
    over-represented in the positives with a G statistic of at least ``min_evidence``, which
    defaults to the 5% critical value. ``sparsity`` is the L1 regularisation strength.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_cues: int = 20_000
    max_entries: int = 4_000_000
    min_evidence: float = 3.84
    sparsity: float = 0.3
    steps: int = 300
    step_size: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FeatureCounts:
    """A sparse matrix of log-scaled feature counts for ``size`` texts, in COO format."""

    size: int
    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.cues], self.size)

    def gradient(self, logit_grads: np.ndarray, cues: int) -> np.ndarray:
        return np.bincount(self.cues, self.values * logit_grads[self.texts], cues)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed features. Weights are >= 0, so padding cannot lower a score."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. The text must not be null."""
        feature_index = pd.Index(self.cues)

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _count_features(texts, feature_index).times(self.weights)
                    + self.bias
                )
            )

        def toxicity(texts: pa.Array) -> pa.Array:
            return map_chunks(score_chunk, texts)

        return F.arrow_udf(toxicity, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

    Null and empty texts are scored as texts with no features. Duplicate rows are each scored.
    """
    return docs.withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.where(model.score(text_or_empty()) < threshold)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model from ``labels`` (doc_id, toxic) that cover a random sample of ``docs``.

    The fraction of toxic labels is the class prior. Labels of 0 or null are otherwise ignored.
    """
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    return train_toxicity(docs, labels.where(F.col("toxic") == 1), prior or 0.0, config)


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with each ``doc_id`` in ``toxic_ids`` as a positive and all of ``docs`` as unlabelled.

    Texts are deduplicated, and rows without an id are not sampled. If there are no positives, the
    model scores every text as ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the class prior must be a probability, not {prior}")
    with scratch_scope():
        positives = sample_texts(docs, toxic_ids, config.max_positives, config.seed)
        unlabelled = sample_texts(docs, docs, config.max_unlabelled, config.seed)
        sample_sizes, doc_counts = zip(
            *(
                df.agg(F.count("*"), F.sum("copies")).first()
                for df in (positives, unlabelled)
            )
        )
        if 0 in sample_sizes or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
        # Rescale the prior: it is a fraction of documents, but the samples are deduplicated.
        prior = min(
            1.0,
            prior
            * (sample_sizes[0] / doc_counts[0])
            / (sample_sizes[1] / doc_counts[1]),
        )
        cues = _select_features(positives, unlabelled, sample_sizes, prior, config)
        matrices = map(
            _collect_counts, (positives, unlabelled), sample_sizes, (cues, cues)
        )
        return ToxicityModel(cues, *minimise_risk(*matrices, len(cues), prior, config))


def minimise_risk(
    positives: FeatureCounts,
    unlabelled: FeatureCounts,
    cues: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with Adam and return the weights and bias.

    The risk is ``prior * loss(positives as toxic) + max(0, clean)``, where ``clean`` is
    ``loss(unlabelled as clean) - prior * loss(positives as clean)``. The first loss is logistic, so
    its gradient does not vanish for misclassified positives. The others are sigmoid losses, which
    are bounded and so limit the effect of a slightly inaccurate prior.
    """
    theta = np.append(np.zeros(cues), _logit(prior))
    momentum = np.zeros_like(theta)
    variance = np.zeros_like(theta)
    positive_weight = prior / positives.size
    for step in range(1, config.steps + 1):
        p_positive, p_unlabelled = (
            _sigmoid(x.times(theta) + theta[-1]) for x in (positives, unlabelled)
        )
        correction = positive_weight * p_positive * (1 - p_positive)
        unlabelled_grads = p_unlabelled * (1 - p_unlabelled) / unlabelled.size
        if p_unlabelled.mean() >= positive_weight * p_positive.sum():
            positive_grads = -positive_weight * (1 - p_positive) - correction
        else:
            # A negative clean loss indicates overfitting, so take a gradient ascent step on it.
            positive_grads = correction
            unlabelled_grads = -unlabelled_grads
        gradient = np.append(
            positives.gradient(positive_grads, cues)
            + unlabelled.gradient(unlabelled_grads, cues)
            + positive_weight * config.sparsity,
            positive_grads.sum() + unlabelled_grads.sum(),
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        denominator = np.sqrt(variance / (1 - 0.99**step)) + positive_weight
        theta -= config.step_size * momentum / (1 - 0.9**step) / denominator
        np.maximum(theta[:-1], 0, out=theta[:-1])
    return theta[:-1], float(theta[-1])


def _select_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    sample_sizes: tuple[int, int],
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select features significantly more common in the positives, by descending G statistic."""
    positive_freqs, unlabelled_freqs = (
        sample.mapInArrow(_document_frequencies, "cue long, n long").toDF("cue", name)
        for sample, name in ((positives, "positives"), (unlabelled, "unlabelled"))
    )
    doc_freqs = (
        positive_freqs.unionByName(unlabelled_freqs, allowMissingColumns=True)
        .fillna(0)
        .groupBy("cue")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("unlabelled").alias("unlabelled"),
        )
    )
    counts = F.col("positives"), F.col("unlabelled")
    total_count = counts[0] + counts[1]
    rates = [count / size for count, size in zip(counts, sample_sizes)]
    g_statistic = 2 * sum(
        F.coalesce(count * F.log(rate * sum(sample_sizes) / total_count), F.lit(0.0))
        for count, rate in zip(counts, rates)
    )
    # Even a feature exclusive to toxic texts has a lift of only 1 / prior over the whole corpus.
    min_lift = min(3.0, (1 + 1 / prior) / 2)
    selected = (
        doc_freqs.where(
            (rates[0] > min_lift * rates[1]) & (g_statistic >= config.min_evidence)
        )
        .orderBy(g_statistic.desc(), "cue")
        .limit(config.max_cues)
        .select("cue", total_count.alias("entries"))
        .toArrow()
    )
    return selected["cue"].to_numpy()[
        np.cumsum(selected["entries"].to_numpy()) <= config.max_entries
    ]


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            features = _Features(batch["text"][chunk])
            codes, hashes = pd.factorize(features.hashes)
            feature_ids = features.counts(codes, len(hashes)).cues
            yield pa.record_batch(
                {"cue": hashes, "n": np.bincount(feature_ids, minlength=len(hashes))}
            )


def _collect_counts(sample: DataFrame, size: int, cues: np.ndarray) -> FeatureCounts:
    feature_index = pd.Index(cues)

    def extract_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                counts = _count_features(batch["text"][chunk], feature_index)
                keys = batch["key"][chunk].take(counts.texts)
                yield pa.record_batch(
                    {"key": keys, "cue": counts.cues, "value": counts.values}
                )

    keyed = sample.select(text_key().alias("key"), "text")
    table = keyed.mapInArrow(
        extract_counts, "key long, cue long, value double"
    ).toArrow()
    table = table.sort_by([("key", "ascending"), ("cue", "ascending")])
    keys, feature_ids, values = (column.to_numpy() for column in table.columns)
    return FeatureCounts(size, pd.factorize(keys)[0], feature_ids, values)


def _count_features(texts: pa.Array, cues: pd.Index) -> FeatureCounts:
    features = _Features(texts)
    return features.counts(cues.get_indexer(features.hashes), len(cues))


class _Features:
    """Hashed word, stem and suffix features for each distinct word in a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = unicode_words(texts)
        self._size = len(texts)
        self._owners = words.owners
        self._words, unique_indices = distinct(words.hashes())
        # Include the surrounding spaces so that stems, suffixes and whole words hash differently.
        starts = words.starts[unique_indices] - 1
        ends = words.ends[unique_indices] + 1
        spans = [
            (0, starts, ends),
            *((size, starts, starts + size + 1) for size in _STEM_BYTES),
            *((size, ends - size - 1, ends) for size in _SUFFIX_BYTES),
        ]
        sizes, span_starts, span_ends = (np.array(column).T for column in zip(*spans))
        is_valid = sizes <= (ends - starts - 2)[:, None]
        self._of_word = np.nonzero(is_valid)[0]
        self._vocabulary = len(unique_indices)
        self.hashes = hash_spans(
            words.data, span_starts[is_valid], span_ends[is_valid]
        ).view(np.int64)

    def counts(self, feature_ids: np.ndarray, n_features: int) -> FeatureCounts:
        """Count features per text. ``feature_ids`` maps each hash to a column, or -1 to skip it."""
        is_selected = feature_ids >= 0
        features_per_word = np.bincount(
            self._of_word[is_selected], minlength=self._vocabulary
        )
        offsets = np.cumsum(features_per_word) - features_per_word
        word_indices, positions = expand_ranges(
            offsets[self._words], features_per_word[self._words]
        )
        flat_indices = (
            self._owners[word_indices] * n_features
            + feature_ids[is_selected][positions]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return FeatureCounts(
            self._size, *np.divmod(flat_indices, max(n_features, 1)), np.log1p(counts)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probability: float) -> float:
    clipped = min(max(probability, 1e-9), 1 - 1e-9)
    return float(np.log(clipped / (1 - clipped)))
