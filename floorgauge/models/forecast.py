"""One-month forecast of daily OEE per machine."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.models import DEFAULT_CUTOFF
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.reports.means import aggregate_daily_totals, mean
from floorgauge.sources.model import DIM_MACHINE
from floorgauge.sources.scratch import materialize
from floorgauge.sources.tables import Source

_RECENT_DAYS = 28
# Prior weight, in days, of the fleet-wide spread in each machine's prediction interval.
_FLEET_PRIOR_DAYS = 10


def oee_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    coverage: float = 0.8,
) -> DataFrame:
    """Return the daily forecast, prediction interval and actual OEE for the month from ``cutoff``.

    Daily OEE is stable with occasional sharp drops, so the forecast averages two medians: that of
    the full history and that of the last four weeks. The interval is based on the machine's own
    quantiles. It is shrunk towards the fleet's spread when the history is short, and widened by
    the fleet's observed drift in level.
    """
    star = open_star(spark, source)
    daily_oee = materialize(
        aggregate_daily_totals(star).select(
            "machine_key", "shift_date", mean().alias("oee")
        )
    )
    history = daily_oee.withColumn(
        "age", F.datediff(F.lit(cutoff), "shift_date")
    ).filter("age > 0")
    tail_probability = (1 - coverage) / 2
    machine_stats = (
        history.groupBy("machine_key")
        .agg(
            F.expr("count(*) - 1 AS evidence"),
            F.percentile("oee", [tail_probability, 0.5, 1 - tail_probability]).alias(
                "quantiles"
            ),
            F.expr(f"median(IF(age <= {_RECENT_DAYS}, oee, NULL)) AS recent"),
        )
        .selectExpr(
            "machine_key",
            "evidence",
            "(quantiles[1] + coalesce(recent, quantiles[1])) / 2 AS forecast_oee",
            "coalesce(abs(recent - quantiles[1]) / 2, 0) AS movement",
            "quantiles[1] - quantiles[0] AS below",
            "quantiles[2] - quantiles[1] AS above",
        )
    )
    pooled_exprs = (
        f"coalesce(try_divide(sum(evidence * {name}), sum(evidence)), 0) AS {name}"
        for name in ("below", "above", "movement")
    )
    fleet = machine_stats.selectExpr(*pooled_exprs).first()

    def margin_sql(side: str) -> str:
        weighted_sum = f"evidence * {side} + {_FLEET_PRIOR_DAYS} * {fleet[side]!r}D"
        return f"greatest(0, ({weighted_sum}) / (evidence + {_FLEET_PRIOR_DAYS}) + {fleet.movement!r}D)"

    forecast_dates = F.sequence(
        F.lit(cutoff), F.date_sub(F.add_months(F.lit(cutoff), 1), 1)
    )
    return (
        with_dimension_code(machine_stats, star, DIM_MACHINE)
        .withColumn("shift_date", F.explode(forecast_dates))
        .join(
            daily_oee.filter(F.col("shift_date") >= cutoff),
            ["machine_key", "shift_date"],
            "left",
        )
        .selectExpr(
            "machine_code",
            "shift_date AS forecast_date",
            "oee AS actual_oee",
            f"greatest(0, forecast_oee - {margin_sql('below')}) AS low_oee",
            "forecast_oee",
            f"least(1, forecast_oee + {margin_sql('above')}) AS high_oee",
        )
    )
