"""Ridge regression and additive backfitting, computed from grouped sums only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgauge.sources.scratch import checkpoint, materialize

# Broadcast threshold for combinations of the low-cardinality factors (tens of megabytes).
_BROADCAST_ROWS = 500_000
# Target cells per partition. Each sweep scans every partition, so tiny partitions add overhead.
_CELLS_PER_TASK = 50_000


def ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> list[float]:
    """Fit a ridge regression without an intercept in a single pass and return its coefficients."""
    sum_exprs = (
        f"sum({left} * {right})" for left in features for right in [*features, target]
    )
    sums = [value or 0.0 for value in df.selectExpr(*sum_exprs).first()]
    moments = np.reshape(sums, (len(features), -1))
    gram = moments[:, :-1] + penalty * np.eye(len(features))
    return np.linalg.solve(gram, moments[:, -1]).tolist()


class AdditiveFit(NamedTuple):
    """The overall ``mean``, and the fitted ``cells`` with a ``<factor>_effect`` for each factor."""

    mean: float
    cells: DataFrame

    def effects(self, factor: str) -> DataFrame:
        """Return the effect and the summed ``weight`` and ``total`` for each level of a factor."""
        effect_col = f"{factor}_effect"
        sum_exprs = (F.sum(name).alias(name) for name in ("weight", "total"))
        return self.cells.groupBy(factor).agg(
            F.max(effect_col).alias(effect_col), *sum_exprs
        )


def backfit(
    cells_df: DataFrame,
    large: str,
    small: Sequence[str],
    num_sweeps: int,
    prior_weight: float = 0.0,
) -> AdditiveFit:
    """Fit an additive model (a mean plus one effect per factor) by backfitting.

    ``cells_df`` has one row per factor combination, with the ``weight`` of its observations and
    their weighted ``total``. Effects start at 0. Each sweep sets every effect to its mean partial
    residual, first for ``large`` and then for each factor in ``small``. ``prior_weight`` shrinks
    the effects of rare levels.

    ``large`` may have any cardinality. The ``small`` factors come from code lists, which bounds
    the number of cells per level of ``large``. The cells are therefore repartitioned once, by
    ``large``, and only the effects of the ``small`` factors are exchanged between sweeps.
    """
    cells_df = materialize(cells_df)
    num_cells, num_combinations, mean = cells_df.selectExpr(
        "count(*)",
        f"count(DISTINCT {', '.join(small)})",
        "coalesce(sum(total) / sum(weight), 0)",
    ).first()
    sweep = _BackfitSweep(
        large, small, mean, prior_weight, broadcast=num_combinations <= _BROADCAST_ROWS
    )

    num_tasks = num_cells // _CELLS_PER_TASK + 1
    num_tasks = min(
        num_tasks, int(cells_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cells_df = cells_df.repartition(num_tasks, large).persist()
    try:
        fitted_df = sweep.fit_large(
            cells_df.withColumns(dict.fromkeys(sweep.small_effects, F.lit(0.0)))
        )
        for _ in range(num_sweeps - 1):
            fitted_df = sweep.fit_large(
                cells_df.join(sweep.fit_small(fitted_df), list(small))
            )
        fitted_df = materialize(fitted_df)
    finally:
        cells_df.unpersist()
    result_df = fitted_df.drop(*sweep.small_effects).join(
        sweep.fit_small(fitted_df), list(small)
    )
    return AdditiveFit(mean, result_df)


@dataclass(frozen=True)
class _BackfitSweep:
    """The two steps of a backfitting sweep. Each takes cells with the other's latest effects."""

    large: str
    small: Sequence[str]
    mean: float
    prior_weight: float
    broadcast: bool

    @property
    def small_effects(self) -> list[str]:
        return [f"{factor}_effect" for factor in self.small]

    def fit_large(self, cells_df: DataFrame) -> DataFrame:
        """Return the cells with an updated effect for the high-cardinality factor."""
        return self._update(cells_df, self.large, "total")

    def fit_small(self, cells_df: DataFrame) -> DataFrame:
        """Return updated effects, one row per combination of the low-cardinality factors."""
        effects_df = cells_df.groupBy(*self.small).agg(
            F.expr("sum(weight) AS weight"),
            F.expr(f"sum(total - weight * {self.large}_effect) AS rest"),
            *(F.expr(f"max({name}) AS {name}") for name in self.small_effects),
        )
        for factor in self.small:
            effects_df = self._update(effects_df, factor, "rest")
        effects_df = checkpoint(effects_df.drop("weight", "rest"))
        return F.broadcast(effects_df) if self.broadcast else effects_df

    def _update(self, df: DataFrame, factor: str, value_col: str) -> DataFrame:
        other_effects = [f"{other}_effect" for other in self.small if other != factor]
        prediction = " + ".join([f"{self.mean!r}D", *other_effects])
        window = f"OVER (PARTITION BY {factor})"
        residual_sum = f"sum({value_col} - weight * ({prediction})) {window}"
        effect = f"{residual_sum} / (sum(weight) {window} + {self.prior_weight!r}D)"
        return df.withColumn(f"{factor}_effect", F.expr(effect))
