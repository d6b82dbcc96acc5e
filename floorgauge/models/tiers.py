"""K-means clustering of machines into tiers, replacing manually maintained ratings."""

from math import dist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.ratios import FACTORS
from floorgauge.operators.ranking import number_rows
from floorgauge.plans.facts import open_star
from floorgauge.reports.means import (
    MEAN_COLUMNS,
    aggregate_machine_totals,
    oee_mean_exprs,
)
from floorgauge.sources.tables import Source

Point = tuple[float, ...]

_FEATURE_COLUMNS = [f"avg_{factor}" for factor in FACTORS]
# The fit converges when no centre moves further than this. A machine can then be closer to
# another centre than to its own by at most twice this distance.
_CONVERGENCE_TOLERANCE = 0.001


class _Cluster(NamedTuple):
    centre: Point
    mean_oee: float


def machine_tier_clustering(
    spark: SparkSession, source: Source, tiers: int = 3
) -> DataFrame:
    """Cluster machines by mean availability, performance and quality; tier 1 has the best OEE.

    Clusters are initialised from equal-size buckets of the OEE ranking, so no random seed is
    needed and the within-cluster variance never exceeds that of the buckets.
    """
    machine_means = aggregate_machine_totals(open_star(spark, source)).select(
        "machine_code", *oee_mean_exprs()
    )
    machines, machine_count = number_rows(
        machine_means.orderBy(F.desc("avg_oee"), "machine_code"), "place"
    )

    assignment = _equal_size_bucket(machine_count, tiers)
    clusters = _summarise_clusters(machines, assignment)
    while clusters:
        centres = [clusters[index].centre for index in sorted(clusters)]
        if len(centres) < tiers:
            centres += _farthest_point(machines, centres)
        assignment = _nearest_centre(centres)["index"]
        previous_count, clusters = len(clusters), _summarise_clusters(
            machines, assignment
        )
        max_movement = max(
            dist(centres[index], cluster.centre) for index, cluster in clusters.items()
        )
        if max_movement <= _CONVERGENCE_TOLERANCE and previous_count == len(
            centres
        ) == len(clusters):
            break

    ranked_indices = sorted(
        clusters, key=lambda index: (-clusters[index].mean_oee, index)
    )
    tier = F.array_position(F.lit(ranked_indices).cast("array<int>"), assignment).cast(
        "int"
    )
    return machines.select("machine_code", *MEAN_COLUMNS, tier.alias("tier"))


def _equal_size_bucket(row_count: int, buckets: int) -> Column:
    """Return the zero-based bucket index for each ``place``, with the larger buckets first."""
    bucket_ends = (
        row_count // buckets * i + min(i, row_count % buckets)
        for i in range(1, buckets)
    )
    return sum(((F.col("place") > end).cast("int") for end in bucket_ends), F.lit(0))


def _summarise_clusters(machines: DataFrame, assignment: Column) -> dict[int, _Cluster]:
    # Clamp the mean so that the centre of identical points is exact despite floating-point error.
    centre_exprs = (
        F.expr(f"least(greatest(avg({name}), min({name})), max({name}))")
        for name in _FEATURE_COLUMNS
    )
    rows = (
        machines.groupBy(assignment.alias("index"))
        .agg(F.avg("avg_oee"), *centre_exprs)
        .collect()
    )
    return {index: _Cluster(tuple(point), mean_oee) for index, mean_oee, *point in rows}


def _nearest_centre(centres: list[Point]) -> Column:
    """Return a struct with the nearest centre's ``index`` and the squared ``distance`` to it."""

    def squared_distance(centre: Point) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURE_COLUMNS, centre)
        )

    candidates = (
        f"struct({squared_distance(c)} distance, {i} index)"
        for i, c in enumerate(centres)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _farthest_point(machines: DataFrame, centres: list[Point]) -> list[Point]:
    """Return the farthest point to reseed an empty cluster, or ``[]`` if all distances are zero."""
    candidates = machines.withColumn(
        "distance", _nearest_centre(centres)["distance"]
    ).filter("distance > 0")
    farthest = (
        candidates.orderBy(F.desc("distance"), "machine_code")
        .select(*_FEATURE_COLUMNS)
        .take(1)
    )
    return [tuple(row) for row in farthest]
