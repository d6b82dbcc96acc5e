"""Test models and approximations against brute-force references or held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from floorgauge.models import weibull
from floorgauge.models.anomalies import shift_anomaly_detection
from floorgauge.models.breakdowns import breakdown_risk_model
from floorgauge.models.drift import scrap_drift_cusum
from floorgauge.models.effects import adjusted_oee
from floorgauge.models.forecast import oee_forecast
from floorgauge.models.remarks import stop_reason_from_remarks
from floorgauge.models.scrap import scrap_rate_model
from floorgauge.models.tiers import machine_tier_clustering
from floorgauge.models.weibull import failure_weibull_fit, fit_weibull
from floorgauge.operators import regression
from floorgauge.reports.estimates import approx_product_reach, approx_stop_quantiles
from floorgauge.sources.model import (
    DOWNTIME_EVENTS,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
)
from floorgauge.sources.tables import open_tables
from tests.compare import assert_same_rows, run_sql
from tests.plants import build_edge_case_plant, build_master_data, utc

APRIL = date(2026, 4, 1)


@pytest.fixture(scope="module")
def sample(samples):
    return samples / "sf0.01"


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def query(folder, sql):
    return run_sql(folder, sql).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "model",
    [
        adjusted_oee,
        approx_product_reach,
        approx_stop_quantiles,
        breakdown_risk_model,
        failure_weibull_fit,
        machine_tier_clustering,
        oee_forecast,
        scrap_rate_model,
        shift_anomaly_detection,
        stop_reason_from_remarks,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


def test_stop_quantiles_are_within_rank_error(spark, samples):
    folder = samples / "sf0.1"
    stops = query(folder, "{{named_unplanned_stops}}").astype(
        {"downtime_duration_min": float}
    )
    groups = stops.groupby(["reason_code", "month_key"]).downtime_duration_min
    estimates = approx_stop_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups.get_group((row.reason_code, row.month_key))
        assert row.stops == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.stops + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.stops - 1


def test_product_reach_is_within_tolerance_of_exact_counts(spark, folder):
    merged = to_pandas(approx_product_reach(spark, folder)).merge(
        query(folder, "{{exact_product_reach}}"), "outer", ["product_code", "month_key"]
    )
    assert (merged.runs_x == merged.runs_y).all()
    for name in ("shifts", "machines", "operators"):
        exact = merged[f"{name}_y"]
        assert ((merged[f"{name}_x"] - exact).abs() <= 0.05 * exact).all()


def test_product_reach_ignores_duplicates_and_row_order(spark, samples):
    tables = open_tables(spark, samples / "sf0.1")
    runs = tables[PRODUCTION_LOG]
    duplicated = tables.with_views({PRODUCTION_LOG: runs.union(runs).repartition(5)})
    expected, actual = (
        approx_product_reach(spark, source) for source in (tables, duplicated)
    )
    assert_same_rows(actual, expected, ignoring=["runs"])


@pytest.mark.parametrize(("source", "limit"), [("sample", 10**6), ("awkward", 0)])
def test_adjusted_oee_matches_row_level_backfitting(
    spark, request, monkeypatch, source, limit
):
    monkeypatch.setattr(regression, "_BROADCAST_ROWS", limit)
    folder = request.getfixturevalue(source)
    rows = query(folder, "SELECT *, oee_pct::DOUBLE AS oee FROM ({{named_oee_rows}})")
    members = {
        "machine": rows.machine_code,
        "product": rows.product_code,
        "shift": rows.shift_type,
    }
    effects = pd.DataFrame(0.0, rows.index, list(members))
    for _ in range(10):
        for factor, member in members.items():
            residuals = (
                rows.oee - rows.oee.mean() - effects.drop(columns=factor).sum(axis=1)
            )
            effects[factor] = residuals.groupby(member).transform("mean")

    actual = adjusted_oee(spark, folder).collect()
    assert len(actual) == sum(member.nunique() for member in members.values())
    for row in actual:
        mask = members[row.factor] == row.member
        adjusted = rows.oee.mean() + effects[row.factor][mask].iloc[0]
        expected = [mask.sum(), rows.oee[mask].mean(), adjusted]
        assert list(row[2:]) == pytest.approx(expected, abs=1e-10)


def fit_weibull_by_bisection(values):
    logs = np.log(values) - np.log(max(values))
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = (low * high) ** 0.5
        weights = np.exp(shape * logs)
        too_small = 1 / shape + logs.mean() > np.average(logs, weights=weights)
        low, high = (shape, high) if too_small else (low, shape)
    return [len(values), shape, max(values) * weights.mean() ** (1 / shape)]


def test_failure_fits_match_bisection(cramped, folder):
    starts = query(
        folder, "SELECT machine_code, epoch_us(start_time) t FROM ({{failures}})"
    )
    gaps = {
        code: np.diff(np.unique(t)) / 3.6e9
        for code, t in starts.groupby("machine_code").t
    }
    expected = {code: hours for code, hours in gaps.items() if len(hours) >= 10}
    actual = failure_weibull_fit(cramped, folder).collect()
    assert {row.machine_code for row in actual} == set(expected) != set()
    for row in actual:
        assert list(row[1:]) == pytest.approx(
            fit_weibull_by_bisection(gaps[row[0]]), rel=1e-8
        )


def test_weibull_fit_on_large_and_skewed_groups(spark):
    rng = np.random.default_rng(4)
    groups = {
        "large": 30 * rng.weibull(0.7, 60_000),
        "steady": 24 + rng.uniform(0, 1e-3, 50),
        "one long": np.r_[np.ones(5000), 1e6],
        "one short": np.r_[np.ones(5000), 1e-9],
    }
    skipped = {"equal": np.full(30, 0.1), "few": np.arange(1.0, 10)}
    rows = [
        (name, float(value))
        for name, values in (groups | skipped).items()
        for value in values
    ]
    actual = fit_weibull(
        spark.createDataFrame(rows, "name string, x double"), "name", "x", 10
    )
    assert {row.name: list(row[1:]) for row in actual.collect()} == {
        name: pytest.approx(fit_weibull_by_bisection(groups[name]), rel=1e-8)
        for name in groups
    }


@pytest.mark.parametrize("chunk_size", [7, 50])
def test_drift_alarms_do_not_depend_on_chunk_size(spark, samples, chunk_size):
    folder = samples / "sf0.001"
    expected = run_sql(folder, "{{scrap_drift_cusum}}")
    assert expected.num_rows > 0
    assert_same_rows(scrap_drift_cusum(spark, folder, chunk_size=chunk_size), expected)


def test_tiers_converge_with_inertia_no_worse_than_terciles(spark, folder):
    machines = to_pandas(machine_tier_clustering(spark, folder))
    machines = machines.sort_values(
        ["avg_oee", "machine_code"], ascending=[False, True]
    )
    assert len(machines) == run_sql(folder, "{{machine_means}}").num_rows
    centroids = machines.groupby("tier").mean(numeric_only=True)
    assert (
        list(centroids.index) == [1, 2, 3] and centroids.avg_oee.is_monotonic_decreasing
    )

    features = ["avg_availability", "avg_performance", "avg_quality"]
    points = machines[features].to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids[features].to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), machines.tier - 1]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.002
    baseline = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in np.array_split(points, 3)
    )
    assert (assigned_distances**2).sum() <= baseline + 1e-12


@pytest.mark.parametrize(
    ("strokes", "tiers"),
    [
        ([900], [1]),
        ([900] * 7, [1] * 7),
        ([900, 900, 900, 300], [1, 1, 1, 2]),
        ([900] * 7 + [301, 300], [1] * 7 + [2, 3]),
    ],
)
def test_tiers_with_few_distinct_machines(spark, tmp_path, strokes, tiers):
    plant = build_master_data()
    for i, stroke_count in enumerate(strokes):
        plant.machine(f"T{i}")
        shift = plant.shift("2026-03-01", 1, f"T{i}")
        plant.run(shift, "P1", stroke_count)
        plant.count(shift, "P1", 7, 3)
    actual = machine_tier_clustering(spark, plant.save(tmp_path)).orderBy(
        "machine_code"
    )
    assert [row.tier for row in actual.collect()] == tiers


def test_breakdown_risk_beats_per_machine_baseline(spark, sample):
    shifts = query(
        sample,
        """SELECT *, shift_log_id IN (SELECT f.shift_log_id FROM ({{failures}}) AS f) AS failed
           FROM ({{keyed_shifts}})""",
    ).set_index("shift_log_id")
    train = shifts[shifts.shift_date < APRIL]
    holdout = shifts[shifts.shift_date >= APRIL].sort_index()
    baseline = holdout.machine_code.map(train.groupby("machine_code").failed.mean())
    baseline = baseline.fillna(train.failed.mean())

    scored = (
        to_pandas(breakdown_risk_model(spark, sample))
        .set_index("shift_log_id")
        .sort_index()
    )
    assert (
        scored.had_breakdown.equals(holdout.failed) and scored.risk.between(0, 1).all()
    )
    assert ((scored.risk - holdout.failed) ** 2).mean() < (
        (baseline - holdout.failed) ** 2
    ).mean()


def test_breakdown_risk_ignores_shifts_that_have_not_ended(spark, awkward):
    tables = open_tables(spark, awkward)
    cutoff = utc("2026-04-04 14:00")
    ended = tables[SHIFT_LOG].where(F.col("shift_end_time") <= cutoff)
    started = tables[SHIFT_LOG].where(F.col("shift_start_time") <= cutoff)
    known_events = tables[DOWNTIME_EVENTS].join(ended, "shift_log_id", "semi")
    expected, actual = (
        breakdown_risk_model(spark, source).join(started, "shift_log_id", "semi")
        for source in (tables.with_views({DOWNTIME_EVENTS: known_events}), tables)
    )
    assert not actual.isEmpty()
    assert_same_rows(actual, expected, ignoring=["had_breakdown"])


def test_scrap_rate_model_beats_per_machine_baseline(spark, sample):
    rows = (
        query(sample, "{{named_oee_rows}}")
        .eval("n = good_pieces + scrap_pieces")
        .query("n > 0")
    )
    train = rows[rows.shift_date < APRIL]
    holdout = rows[rows.shift_date >= APRIL]
    totals = train.groupby("machine_code")[["scrap_pieces", "n"]].sum()
    baseline = holdout.machine_code.map(totals.scrap_pieces / totals.n)
    baseline = baseline.fillna(train.scrap_pieces.sum() / train.n.sum())

    scored = to_pandas(scrap_rate_model(spark, sample))
    columns = ["shift_log_id", "product_code", "n", "scrap_pieces"]
    assert sorted(scored.iloc[:, :4].values.tolist()) == sorted(
        holdout[columns].values.tolist()
    )
    error = (
        (scored.predicted_rate * scored.inspected_pieces - scored.scrap_pieces)
        .abs()
        .sum()
    )
    assert error < 0.9 * (baseline * holdout.n - holdout.scrap_pieces).abs().sum()


def test_scrap_rate_model_does_not_leak_holdout_counts(spark, awkward):
    tables = open_tables(spark, awkward)
    joined = tables[QUALITY_LOG].join(
        tables[SHIFT_LOG].drop("created_at"), "shift_log_id"
    )
    altered_scrap = F.expr(
        "IF(shift_date >= '2026-04-01' AND good_pieces > 0, 5, scrap_pieces)"
    )
    altered_log = QUALITY_LOG.conform(joined.withColumn("scrap_pieces", altered_scrap))
    scored = scrap_rate_model(spark, tables)
    assert to_pandas(scored).predicted_rate.between(0, 1).all()
    assert_same_rows(
        scored,
        scrap_rate_model(spark, tables.with_views({QUALITY_LOG: altered_log})),
        ignoring=["inspected_pieces", "scrap_pieces"],
    )


def test_forecast_beats_mean_baseline_with_calibrated_intervals(spark, sample):
    daily = query(
        sample,
        "SELECT machine_code, shift_date, avg(oee_pct) oee FROM ({{named_oee_rows}}) GROUP BY ALL",
    )
    baseline = daily[daily.shift_date < APRIL].groupby("machine_code").oee.mean()
    forecast = to_pandas(oee_forecast(spark, sample))
    assert len(forecast) == len(forecast.drop_duplicates()) == 30 * len(baseline)
    merged = forecast.merge(daily.rename(columns={"shift_date": "forecast_date"}))
    assert len(merged) == forecast.actual_oee.count() and np.allclose(
        merged.actual_oee, merged.oee
    )

    error = (merged.forecast_oee - merged.oee).abs().mean()
    assert error < (merged.machine_code.map(baseline) - merged.oee).abs().mean()
    assert 0.72 <= merged.oee.between(merged.low_oee, merged.high_oee).mean() <= 0.88


def test_forecast_has_ordered_bounds_and_no_holdout_leakage(spark, awkward):
    tables = open_tables(spark, awkward)
    train = tables.with_views(
        {SHIFT_LOG: tables[SHIFT_LOG].where(F.col("shift_date") < APRIL)}
    )
    forecast = oee_forecast(spark, tables)
    assert (
        to_pandas(forecast).eval("0 <= low_oee <= forecast_oee <= high_oee <= 1").all()
    )
    assert_same_rows(forecast, oee_forecast(spark, train), ignoring=["actual_oee"])


def test_reason_accuracy_is_comparable_to_first_word_baseline(spark, sample):
    stops = query(
        sample,
        """SELECT downtime_event_id, reason_code, lower(split_part(trim(remarks), ' ', 1)) AS word,
                  reason_code IS NOT NULL AND start_time < '2026-04-01' AS training
           FROM downtime_events LEFT JOIN dim_downtime_reason ON reason_code = downtime_reason_code
           WHERE trim(remarks, ' ') <> ''""",
    ).set_index("downtime_event_id")
    holdout = stops[~stops.training].sort_index()
    lookup = (
        stops[stops.training]
        .groupby("word")
        .reason_code.agg(lambda codes: codes.mode()[0])
    )

    scored = to_pandas(stop_reason_from_remarks(spark, sample))
    scored = scored.set_index("downtime_event_id").sort_index()
    assert scored.known_code.equals(holdout.reason_code)
    num_correct = (scored.predicted_code == holdout.reason_code).sum()
    assert num_correct >= 0.98 * (holdout.word.map(lookup) == holdout.reason_code).sum()


def test_reason_prediction_uses_full_remark_and_ignores_case(spark, tmp_path):
    plant = build_master_data()
    shift = plant.shift("2026-03-01", 1, "M1")
    # These remarks are synthetic.
    training_examples = [
        ("JAM", "rod stuck again", 9),
        ("NO_RESIN", "hopper dry again", 5),
    ]
    for reason, remark, count in training_examples:
        for _ in range(count):
            plant.stop(shift, 0, 60, reason, remarks=remark)
    cases = {
        "HOPPER": "NO_RESIN",
        "again " * 5000 + "hopper": "NO_RESIN",
        "\t": "JAM",
        "?!": "JAM",
    }
    for remark in [*cases, "  ", None]:
        plant.stop(shift, 0, 60, "typo", remarks=remark)
    scored = stop_reason_from_remarks(spark, plant.save(tmp_path)).orderBy(
        "downtime_event_id"
    )
    assert [row.predicted_code for row in scored.collect()] == list(cases.values())


def test_frequent_remark_does_not_bias_common_words(spark, tmp_path):
    plant = build_master_data()
    shift = plant.shift("2026-03-01", 1, "M1")
    # These remarks are synthetic.
    for i in range(3000):
        plant.stop(shift, 0, 60, "JAM", remarks="rod stuck again")
        if i < 40:
            reason = "FUSE" if i < 8 else "NO_RESIN"
            plant.stop(shift, 0, 60, reason, remarks=f"hopper {i} dry")
            plant.stop(shift, 0, 60, "TOOL_SWAP", remarks=f"tool {i} again")
    plant.stop(shift, 0, 60, "typo", remarks="hopper again")
    assert (
        stop_reason_from_remarks(spark, plant.save(tmp_path)).first()[2] == "NO_RESIN"
    )


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    plant, rng = build_master_data(), random.Random(6)
    injected = {5: "stops", 17: "speed", 29: "scrap"}
    for day in range(40):
        # Normal values for M2 would be anomalous for M1.
        for machine, base_stop, base_scrap in [("M1", 1200, 0.02), ("M2", 18000, 0.4)]:
            shift = plant.shift(date(2026, 1, 1) + timedelta(day), 1, machine)
            anomaly = injected.get(shift["shift_log_id"])
            stop_seconds = (
                18000 if anomaly == "stops" else base_stop * rng.uniform(0.8, 1.2)
            )
            pieces = int((28800 - stop_seconds) / 18 * rng.uniform(0.9, 1))
            scrap = int(
                pieces
                * (0.4 if anomaly == "scrap" else base_scrap)
                * rng.uniform(0.8, 1.2)
            )
            plant.stop(shift, 0, stop_seconds, "JAM")
            plant.run(shift, "P1", pieces * (10 if anomaly == "speed" else 1))
            plant.count(shift, "P1", pieces - scrap, scrap)
    flagged = shift_anomaly_detection(spark, plant.save(tmp_path)).where("is_anomaly")
    assert dict(flagged.select("shift_log_id", "main_signal").collect()) == injected


def test_anomaly_scores_change_smoothly_with_peer_count(spark, tmp_path):
    plant = build_master_data()
    for peers in range(17, 24):
        plant.machine(machine := f"with {peers}")
        for day in range(100 + peers):
            shift = plant.shift(date(2026, 1, 1) + timedelta(day), 1, machine)
            plant.stop(shift, 0, 1200 if day < 100 else 18000, "JAM")
            plant.run(shift, "P1" if day < 100 else "P2", 500)
    scores = shift_anomaly_detection(spark, plant.save(tmp_path)).where(
        "product_code = 'P2'"
    )
    peers, z_scores = zip(
        *sorted(scores.select("peers", "stops_z").distinct().collect())
    )
    assert peers == tuple(range(17, 24))
    assert all(0 < step < 0.1 for step in -np.diff(z_scores))


def test_weibull_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(weibull, "_MAX_NEWTON_STEPS", 2)
    gaps = spark.range(1, 50).selectExpr("'M1' AS machine", "double(id) AS hours")
    with pytest.raises(SparkRuntimeException, match="fit for M1 did not converge"):
        fit_weibull(gaps, "machine", "hours", 10).collect()


@pytest.fixture
def awkward_with_an_outage(tmp_path):
    plant = build_edge_case_plant()
    plant.machine("steady")
    for day in range(30):
        shift = plant.shift(date(2026, 1, 1) + timedelta(day), 1, "steady")
        plant.stop(shift, 0, 600 if day else 25000, "JAM")
        plant.run(shift, "P1", 200)
    return plant.save(tmp_path)


@pytest.mark.parametrize("folder", ["sample", "awkward_with_an_outage"], indirect=True)
def test_every_row_gets_an_anomaly_score_and_few_are_flagged(spark, folder):
    scored = to_pandas(shift_anomaly_detection(spark, folder))
    assert len(scored) == run_sql(folder, "{{oee_transform}}").num_rows
    assert np.isfinite(scored.anomaly_score).all()
    assert 0 < scored.is_anomaly.mean() < 0.15
