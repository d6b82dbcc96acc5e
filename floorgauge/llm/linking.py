"""Near-duplicate clustering over LSH band buckets, without generating all pairs in a bucket.

Each text is first compared with the most central text in its buckets, which resolves a group of
near duplicates with one comparison per member. In buckets that still span multiple classes, each
pass compares a set of pivots with the other members and removes them, until one class remains.

Large buckets spanning multiple classes contain texts that are similar but below the threshold, such
as filled-in forms. Before the pivot passes, these texts are rebucketed by their rarest shingles,
where collisions are infrequent. A pair sharing a band is skipped only if both texts are already in
the same class or their weights cannot reach the threshold.

Each bucket member has a ``node`` (its text key and weights), the ``root`` node of its class, and
``at_stake``, an upper bound on its weighted overlap with any other member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorgauge.llm.components import merge_components, replace_with_root
from floorgauge.llm.corpus import checkpoint_and_clean_shuffles
from floorgauge.llm.weighted_minhash import BandingConfig
from floorgauge.sources.scratch import materialize

# Pivots per bucket in the first pass, and the growth factor for each subsequent pass.
_PIVOT_GROWTH = 16
# Up to this per-pass limit, Spark selects each bucket's pivots map-side, before the shuffle.
_MAX_PIVOTS = 512


def link_texts(
    vectors: DataFrame, banding: BandingConfig, threshold: float
) -> DataFrame:
    """Return (node, root) text keys for all non-root texts from ``build_weighted_vectors``."""
    roots = vectors.select(_node_struct()).withColumn("root", F.col("node")).limit(0)

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        return merge_components(
            roots,
            checkpoint_and_clean_shuffles(
                _verified(materialize(pairs), vectors, threshold)
            ),
        )

    singleton_columns = {"root": F.col("node"), "in_main_class": F.lit(False)}
    band_members = materialize(_band_buckets(vectors, banding)).withColumns(
        singleton_columns
    )
    candidates = _candidate_pairs(
        band_members, _select_pivots(band_members, 1), threshold
    )
    roots = verify_and_merge(_first_pair(candidates, F.col("node.text_key")))

    members = _unresolved_members(band_members, roots, threshold)
    n_pivots = _PIVOT_GROWTH
    keys_to_rebucket = members.filter("crowded").select("node.text_key")
    if not keys_to_rebucket.isEmpty():
        rebucketed = _prefix_buckets(
            vectors.join(keys_to_rebucket, "text_key", "left_semi"), threshold
        )
        members = members.filter("NOT crowded").unionByName(
            _unresolved_members(rebucketed, roots, threshold)
        )
    pair_key = [fn("node.text_key", "pivot.text_key") for fn in (F.least, F.greatest)]
    while not members.isEmpty():
        pivots = _select_pivots(members, n_pivots)
        roots = verify_and_merge(
            _first_pair(_candidate_pairs(members, pivots, threshold), *pair_key)
        )
        remaining = members.join(pivots, ["bucket", "node"], "left_anti")
        members = _unresolved_members(remaining, roots, threshold)
        n_pivots = min(n_pivots * _PIVOT_GROWTH, _MAX_PIVOTS)
    return roots.selectExpr("node.text_key AS node", "root.text_key AS root")


def _node_struct() -> Column:
    """Build a node that sorts by private weight, making the most central text pivot and root."""
    return F.struct("private", "shared", "text_key").alias("node")


def _band_buckets(vectors: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return one bucket member for each band of a text that could collide with another text."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(
        shingles: pa.Array, weights: pa.Array, private_weights: pa.Array
    ) -> pa.Array:
        keys = map(
            banding.keys, _rows(shingles), _rows(weights), private_weights.to_pylist()
        )
        return pa.array(keys, pa.list_(pa.int64()))

    bucket = F.explode_outer(compute_band_keys("shingles", "weights", "private")).alias(
        "bucket"
    )
    members = vectors.select(_node_struct(), F.col("shared").alias("at_stake"), bucket)
    return members.dropna(subset="bucket")


def _prefix_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one bucket member per prefix shingle, i.e. one that could be the rarest shared with a
    near duplicate. If it is, the suffix weight from that shingle (``at_stake``) bounds the overlap.
    """

    def build_prefix(
        shingles: np.ndarray,
        weights: np.ndarray,
        doc_freqs: np.ndarray,
        private_weight: float,
    ):
        order = np.lexsort((shingles, doc_freqs))[::-1]
        max_overlap = np.cumsum(weights[order], dtype=float)
        entries = pa.record_batch({"at_stake": max_overlap, "bucket": shingles[order]})
        return entries.filter(
            max_overlap >= threshold * (max_overlap[-1] + private_weight)
        ).to_struct_array()

    @F.arrow_udf("array<struct<at_stake double, bucket long>>")
    def build_prefixes(
        shingles: pa.Array,
        weights: pa.Array,
        doc_freqs: pa.Array,
        private_weights: pa.Array,
    ) -> pa.Array:
        prefixes = list(
            map(
                build_prefix,
                *map(_rows, (shingles, weights, doc_freqs)),
                private_weights.to_pylist(),
            )
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, prefixes)]), pa.concat_arrays(prefixes)
        )

    entries = F.inline_outer(build_prefixes("shingles", "weights", "dfs", "private"))
    return vectors.select(_node_struct(), entries).dropna(subset="bucket")


def _select_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Select the next ``n_pivots`` members of each bucket to compare with all other members."""
    # Rank members outside the main class first; removing them leaves a single-class bucket.
    bucket_window = Window.partitionBy("bucket").orderBy("in_main_class", "node")
    ranked = members.withColumn("turn", F.row_number().over(bucket_window))
    return materialize(ranked.filter(F.col("turn") <= n_pivots).drop("turn"))


def _unresolved_members(
    members: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return members, with their roots, that could still link to another class in their bucket."""
    nodes = members.select("bucket", "node", "at_stake", F.col("node").alias("root"))
    members = materialize(replace_with_root(nodes, "root", roots))
    weight = _total_weight(F.col("node"))
    unmatchable_weight = weight - F.col("at_stake")
    bucket_stats = materialize(
        members.groupBy("bucket", "root")
        .agg(
            F.count("*").alias("size"),
            F.min(weight).alias("weight"),
            F.min(unmatchable_weight).alias("aside"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            (F.sum("size") > _PIVOT_GROWTH).alias("crowded"),
            F.max(F.struct("size", "root"))["root"].alias("main_class"),
            *(F.min(name).alias(f"least_{name}") for name in ("weight", "aside")),
        )
        .filter("classes > 1")
    )
    # The union weight is at least one text's total weight plus the other's unmatchable weight.
    min_union = F.greatest(
        weight + F.col("least_aside"), F.col("least_weight") + unmatchable_weight
    )
    return materialize(
        members.join(bucket_stats, "bucket")
        .filter(F.col("at_stake") >= threshold * min_union)
        .selectExpr(*members.columns, "crowded", "root = main_class AS in_main_class")
    )


def _candidate_pairs(
    members: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-class (pivot, member) pairs whose similarity upper bound meets the threshold."""
    pivots = pivots.selectExpr(
        "bucket", "node AS pivot", "root AS one", "at_stake AS pivot_stake"
    )
    member, pivot = F.col("node"), F.col("pivot")
    max_similarity = _jaccard(member, pivot, F.least("at_stake", "pivot_stake"))
    return (
        members.join(pivots, "bucket")
        .filter((F.col("root") != F.col("one")) & (max_similarity >= threshold))
        .select(pivot, member, "one", F.col("root").alias("other"))
    )


def _first_pair(pairs: DataFrame, *by: Column) -> DataFrame:
    """Return the pair with the most central pivot in each group."""
    return (
        pairs.groupBy(*by)
        .agg(F.min(F.struct(*pairs.columns)).alias("pair"))
        .select("pair.*")
    )


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the roots (``one``, ``other``) of pairs whose exact similarity meets the threshold."""

    @F.arrow_udf("double")
    def compute_overlap(
        shingles: pa.Array,
        weights: pa.Array,
        other_shingles: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        return pa.array(
            map(
                _weighted_overlap,
                *map(_rows, (shingles, weights, other_shingles, other_weights)),
            ),
            pa.float64(),
        )

    # A pivot can appear in many pairs, so join its vector last to avoid shuffling the copies.
    for side in ("node", "pivot"):
        side_vectors = vectors.select("text_key", "shingles", "weights")
        side_vectors = side_vectors.toDF(
            *(f"{side}_{name}" for name in side_vectors.columns)
        )
        pairs = pairs.join(
            side_vectors, F.col(side).text_key == F.col(f"{side}_text_key")
        )
    overlap = compute_overlap(
        "node_shingles", "node_weights", "pivot_shingles", "pivot_weights"
    )
    return pairs.filter(
        _jaccard(F.col("node"), F.col("pivot"), overlap) >= threshold
    ).select("one", "other")


def _weighted_overlap(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    indices = np.searchsorted(other_shingles[:-1], shingles)
    is_match = other_shingles[indices] == shingles
    return np.minimum(weights[is_match], other_weights[indices[is_match]]).sum(
        dtype=float
    )


def _total_weight(node: Column) -> Column:
    return node.shared + node.private


def _jaccard(left: Column, right: Column, overlap: Column) -> Column:
    return overlap / (_total_weight(left) + _total_weight(right) - overlap)


def _rows(lists: pa.Array) -> Iterator[np.ndarray]:
    return (row.values.to_numpy() for row in lists)
