"""Downtime reason classification from free-text crew remarks."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.text import normalize_ascii
from floorgauge.models import DEFAULT_CUTOFF
from floorgauge.sources.model import DIM_DOWNTIME_REASON, DOWNTIME_EVENTS
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source, open_tables

# A word is a sequence of letters and digits, or a single ideograph (those scripts have no spaces).
_WORD_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{M}\p{N}&&[^\p{IsIdeographic}]]+"
# Pseudo-count of occurrences with other reasons, which down-weights rare terms.
_RELIABILITY_SMOOTHING = 5
_MOST_FREQUENT_CODE_SQL = "min(struct(-uses, known_code)).known_code AS code"


def stop_reason_from_remarks(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict reasons for stops with remarks that have an unknown code or start from ``cutoff`` on.

    The model is a decision list over the unigrams and bigrams of the full remark: the term most
    reliably associated with a single reason in training determines the prediction. Remarks with
    no known term fall back to the most frequent reason.
    """
    tables = open_tables(spark, source)
    known_codes = tables[DIM_DOWNTIME_REASON].selectExpr("reason_code AS known_code")
    stops = tables[DOWNTIME_EVENTS].filter("trim(remarks) != ''")
    is_before_cutoff = F.col("start_time") < datetime.combine(
        cutoff, time(), timezone.utc
    )

    # Remarks often repeat, so deduplicate them before tokenizing and classifying.
    training_examples = materialize(
        stops.filter(is_before_cutoff)
        .groupBy("remarks", F.col("downtime_reason_code").alias("known_code"))
        .count()
        .join(known_codes, "known_code")
    )
    stops_to_classify = stops.join(
        known_codes, F.col("downtime_reason_code") == F.col("known_code"), "left"
    ).filter(F.isnull("known_code") | ~is_before_cutoff)
    predictions = materialize(
        _explode_terms(
            stops_to_classify.select("remarks")
            .distinct()
            .select("remarks", _fingerprint())
        )
        .join(materialize(_learn_rules(training_examples)), "term")
        .groupBy("fingerprint")
        .agg(F.expr("min(struct(-reliability, code)).code AS code"))
    )
    code_counts = training_examples.groupBy("known_code").agg(
        F.sum("count").alias("uses")
    )
    fallback = code_counts.selectExpr(_MOST_FREQUENT_CODE_SQL).scalar()
    return (
        stops_to_classify.select("downtime_event_id", "known_code", _fingerprint())
        .join(predictions, "fingerprint", "left")
        .select(
            "downtime_event_id",
            "known_code",
            F.coalesce("code", fallback).alias("predicted_code"),
        )
    )


def _fingerprint() -> Column:
    """Hash the remark into a compact join key, to avoid copying its text to every term row."""
    return F.expr("unhex(sha2(remarks, 256)) AS fingerprint")


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode each remark into one row per distinct term: unigrams, bigrams and the first token."""
    bigrams = "transform(words, (word, i) -> concat_ws(' ', get(words, i - 1), word))"
    first_token = "concat('^', substring_index(remarks, ' ', 1))"
    terms = f"array_union(words, array_append({bigrams}, {first_token}))"
    return (
        df.withColumn("remarks", normalize_ascii("remarks"))
        .withColumn("words", F.regexp_extract_all("remarks", F.lit(_WORD_PATTERN), 0))
        .withColumn("term", F.explode(F.expr(terms)))
        .drop("remarks", "words")
    )


def _learn_rules(training_examples: DataFrame) -> DataFrame:
    """Return each term's most frequent ``code`` by weight, with its ``reliability`` score.

    A remark's weight grows logarithmically with its frequency. Otherwise one boilerplate remark
    would tie all of its common words to its own reason.
    """
    frequency = "sum(count) OVER (PARTITION BY remarks)"
    # Decimal sums are order-independent, so ties between rules are broken deterministically.
    weight = F.expr(
        f"CAST(count / {frequency} * (1 + log2({frequency})) AS DECIMAL(8, 4))"
    )
    return (
        _explode_terms(training_examples.withColumn("weight", weight))
        .groupBy("term", "known_code")
        .agg(F.sum("weight").alias("uses"))
        .groupBy("term")
        .agg(
            F.expr(_MOST_FREQUENT_CODE_SQL),
            F.expr(
                f"max(uses) / (sum(uses) + {_RELIABILITY_SMOOTHING}) AS reliability"
            ),
        )
    )
