"""Machine, product and shift effects on OEE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgauge.functions.ratios import BASIS_POINT_SCALE
from floorgauge.operators.combine import union_with_label
from floorgauge.operators.regression import backfit
from floorgauge.plans.facts import open_star
from floorgauge.plans.lookups import with_dimension_code
from floorgauge.sources.model import DIM_MACHINE, DIM_PRODUCT, FACT_OEE
from floorgauge.sources.tables import Source


def adjusted_oee(spark: SparkSession, source: Source, sweeps: int = 10) -> DataFrame:
    """Return OEE per machine, product and shift type, raw and adjusted for the other two factors.

    For example, ``raw_oee`` understates a machine that only runs difficult products.
    """
    star = open_star(spark, source)
    cells = (
        star[FACT_OEE]
        .groupBy("machine_key", "product_key", "shift_type")
        .agg(
            F.count("*").alias("weight"),
            (F.sum("oee_bp") / BASIS_POINT_SCALE).alias("total"),
        )
    )
    fit = backfit(cells, "machine_key", ["product_key", "shift_type"], sweeps)

    def select_factor_oee(
        effects: DataFrame, factor: str, label_column: str
    ) -> DataFrame:
        return effects.select(
            F.col(label_column).alias("member"),
            F.col("weight").alias("fact_rows"),
            F.expr("total / weight AS raw_oee"),
            (fit.mean + F.col(f"{factor}_effect")).alias("adjusted_oee"),
        )

    machine_effects = with_dimension_code(fit.effects("machine_key"), star, DIM_MACHINE)
    product_effects = with_dimension_code(fit.effects("product_key"), star, DIM_PRODUCT)
    return union_with_label(
        "factor",
        {
            "machine": select_factor_oee(
                machine_effects, "machine_key", "machine_code"
            ),
            "product": select_factor_oee(
                product_effects, "product_key", "product_code"
            ),
            "shift": select_factor_oee(
                fit.effects("shift_type"), "shift_type", "shift_type"
            ),
        },
    )
