"""Document quality rules recorded as a failure bitmask, using only built-in Spark functions.

Scanning the text is the expensive step, so it runs once: ``build_quality_metrics`` computes each
document's metrics and sets one bit per failed rule. A ``Policy`` is just a mask over those bits.
Changing the policy or running rule ablations reads only the metrics table, never the corpus.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.corpus import let, text_or_empty
from floorgauge.sources.scratch import materialize

# Maps each rule to its SQL failure condition. A rule's position determines its bit in persisted
# metrics tables, so new rules must be appended at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "2 * n_shouted_words > n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
}

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_PHRASE_WORDS = 3


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask for the given rule names."""
    bits = {name: 1 << position for position, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keep a document that fails no ``fatal`` rule and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        fatal, minor = (
            failed_bits.bitwiseAND(rule_bitmask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerance)


BASE_POLICY = Policy("v1", fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=(*BASE_POLICY.fatal, "symbols", "repeated_lines", "shouting"),
    minor=("too_long", "short_words", "long_words", "few_letters"),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failed_bits``, and return the stored table.

    Output goes to the new directory ``path``, or to scratch storage if omitted. A null or empty
    text has no words and fails only ``too_short``. Duplicate rows and null ids each produce their
    own output row. Other input columns are ignored.
    """
    failed_bits = sum(
        F.expr(condition).cast("long") * rule_bitmask([name])
        for name, condition in RULES.items()
    )
    metrics = measure(docs).withColumn("failed_bits", failed_bits)
    if path is None:
        return materialize(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def measure(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the quality rules. Words are delimited by ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    ``n_shouted_words`` counts words with at least two uppercase letters and no lowercase letters.
    """
    text, words = text_or_empty(), F.col("words")
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE}]+"), 0).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ).alias("lines"),
        _total_length(F.regexp_extract_all(text, F.lit(_SYMBOL_PATTERN), 0)).alias(
            "n_symbols"
        ),
    )
    # Most words start with a lowercase letter, so a cheap range check usually avoids the regex.
    no_lowercase = F.filter(
        words, lambda word: ~word.between("a", "zz") & ~word.rlike(r"\p{Ll}")
    )
    features = tokenized.withColumns(
        {"phrases": _sorted_phrases(words), "unusual": no_lowercase}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": _total_length(words),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_phrase_words(F.col("phrases")),
        "n_shouted_words": _count_matches("unusual", r"^\P{Lu}*+\p{Lu}\P{Lu}*+\p{Lu}"),
        "n_letterless_words": F.size("unusual") - _count_matches("unusual", r"\p{L}"),
    }
    return features.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and a comma-separated list of ``failed_rules``."""
    failed_bits = F.col("failed_bits")
    failed_rules = [
        F.when(failed_bits.bitwiseAND(rule_bitmask([name])) != 0, name)
        for name in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy. Empty input returns no rows.

    ``kept_docs`` counts documents that pass the policy and ``failing_docs`` those that fail the
    rule. ``rescued_docs`` and ``rescued_words`` count what would be recovered by disabling the
    rule, and ``at_risk_docs`` counts documents that would be lost by making it fatal.
    """
    # Pre-aggregate to at most one row per bitmask, regardless of corpus size.
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failed_bits = F.col("failed_bits")
    scenarios = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            (failed_bits.bitwiseAND(rule_bitmask([name])) != 0).alias("fails"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(failed_bits.bitwiseAND(~rule_bitmask([name]))).alias(
                "kept_if_waived"
            ),
        )
        for policy in policies
        for name in RULES
    ]
    sum_exprs = {
        "kept_docs": "IF(kept, docs, 0)",
        "failing_docs": "IF(fails, docs, 0)",
        "rescued_docs": "IF(kept_if_waived AND NOT kept, docs, 0)",
        "rescued_words": "IF(kept_if_waived AND NOT kept, words, 0)",
        "at_risk_docs": "IF(kept AND fails, docs, 0)",
    }
    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*scenarios)))
        .groupBy("policy_version", "rule")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
    )


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_matches(array_col: str, pattern: str) -> Column:
    return F.size(F.filter(array_col, lambda item: item.rlike(pattern)))


def _sorted_phrases(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_phrases = F.size(words) - (_PHRASE_WORDS - 1)
    slices = [
        F.slice(words, i + 1, n_phrases).alias(f"word{i}") for i in range(_PHRASE_WORDS)
    ]
    phrases = F.arrays_zip(*slices, F.sequence(F.lit(1), n_phrases).alias("position"))
    return F.when(n_phrases > 0, F.sort_array(phrases))


def _count_repeated_phrase_words(phrases: Column) -> Column:
    def matches_previous(index: Column) -> Column:
        current = phrases[index]
        previous = phrases[index - 1]
        matches = [
            current[f"word{i}"] == previous[f"word{i}"] for i in range(_PHRASE_WORDS)
        ]
        return matches[2] & matches[1] & matches[0]

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(F.lit(_PHRASE_WORDS), start - F.get(starts, index - 1))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    dup_indices = F.filter(F.sequence(F.lit(1), F.size(phrases) - 1), matches_previous)
    start_pairs = F.transform(
        dup_indices, lambda i: F.array(phrases[i - 1].position, phrases[i].position)
    )
    return F.when(
        F.size(phrases) > 1,
        let(F.sort_array(F.flatten(start_pairs)), count_covered_words),
    ).otherwise(0)
