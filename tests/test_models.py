"""Tests for fitted models and approximate aggregates, which have no SQL equivalent."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import build_edge_case_tables, write_tables
from tests.builders import (
    compute_window_statistics,
    build_history,
    raw_frame,
    row,
    weekdays,
)
from tests.compare import assert_same_rows, connect
from weightbook.models import clusters, forecast, regimes
from weightbook.queries import analytics, audits
from weightbook.queries.registry import load_equivalent_sql
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import materialize


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


def fetch(data_dir: str, columns: str, relation: str, clauses: str = "") -> list[tuple]:
    with connect(data_dir) as connection:
        query = f"SELECT {columns} FROM ({load_equivalent_sql(relation)}) {clauses}"
        return connection.sql(query).fetchall()


def test_clustering_converges_with_low_within_cluster_variance(spark, data_dir):
    result = analytics.volatility_clusters(spark, data_dir)
    columns = "code, avg(part), stddev_samp(part)"
    clauses = "GROUP BY code HAVING count(*) >= 7"
    profiles = fetch(data_dir, columns, "daily_series", clauses)
    assert_same_rows(result.select("code", "level", "volatility"), profiles)

    matrix = np.array(result.drop("code").collect())
    scale = matrix[:, :2].std(axis=0, ddof=1)
    labels = matrix[:, 2].astype(int) - 1
    points = matrix[:, :2] / scale
    assigned_centroids = matrix[:, 3:] / scale
    centroids = np.unique(assigned_centroids, axis=0)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.array_equal(centroids[labels], assigned_centroids)
    assert np.array_equal(distances.argmin(axis=1), labels)
    assert np.linalg.norm(means - centroids, axis=1).max() <= 0.05
    assert (distances.min(axis=1) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    "levels", [[], [0.1], [0.1] * 3, [0.1, 0.1, 0.1, 0.7, 0.7, 9.0]]
)
def test_fewer_distinct_profiles_give_fewer_clusters(spark, levels):
    rows = [(str(index), level, 0.3) for index, level in enumerate(levels)]
    profiles_df = create_local_df(
        spark, rows, "code string, level double, volatility double"
    )
    expected = [
        (*record, sorted(set(levels)).index(record[1]) + 1, *record[1:])
        for record in rows
    ]
    assert_same_rows(clusters.cluster_profiles(profiles_df), expected)


def test_fit_raises_if_not_converged(spark):
    raw_df = raw_frame(spark, build_history(list("ABCDEF"), weekdays(9)))
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.cluster_profiles(clusters.build_security_profiles(raw_df), max_steps=1)
    with pytest.raises(RuntimeError, match="not settled"):
        regimes.fit(regimes.build_shock_series(raw_df), max_steps=1)


def test_forecasts_match_exact_least_squares_fit(spark, data_dir):
    series = defaultdict(list)
    for code, *record in fetch(
        data_dir, "code, reference_date, part", "daily_series", "ORDER BY 2"
    ):
        series[code].append(record)
    training, held_out = [], {}
    for code, records in series.items():
        for end, (day, actual) in enumerate(records[7:], start=7):
            window = [part for _, part in records[end - 7 : end]]
            example = [1.0, window[-1], *compute_window_statistics(window), actual]
            if day < date(2024, 1, 1):
                training.append(example)
            else:
                held_out[code, day, actual] = example[:-1]
    weights = np.linalg.lstsq(np.array(training)[:, :-1], np.array(training)[:, -1])[0]

    result = analytics.forecast_next_participation(spark, data_dir).collect()
    expected = {key: features @ weights for key, features in held_out.items()}
    assert {record[:3]: record.predicted for record in result} == pytest.approx(
        expected, abs=1e-6
    )


def test_forecast_is_null_without_training_examples(spark, sandbox):
    raw_df = raw_frame(spark, build_history(["AAA3"], weekdays(9)))
    result = forecast.backtest(raw_df, date(2020, 1, 1), sandbox.path("model"))
    assert [record.predicted for record in result.collect()] == [None, None]


def test_forecast_handles_collinear_features(spark, sandbox):
    trend_rows = [row("AAA3", day, index) for index, day in enumerate(weekdays(30))]
    result = forecast.backtest(
        raw_frame(spark, trend_rows), date(2024, 2, 1), sandbox.path("model")
    )
    errors = [record.predicted - record.actual for record in result.collect()]
    assert errors == pytest.approx([0] * 7, abs=1e-3)


def test_regime_inference_matches_brute_force_path_enumeration():
    model = regimes.INITIAL_MODEL
    series = [[None], [None, 3.0, 2.5, 0.0, 0.4], [4.0, 0.3]]
    expected = []
    for shocks in series:
        paths = np.array(list(product((0, 1), repeat=len(shocks))))
        stddevs = np.array(model.deviation)[paths]
        transition_probs = np.array(model.transition)[paths[:, :-1], paths[:, 1:]]
        densities = np.exp(-0.5 * (np.array(shocks, float) / stddevs) ** 2) / stddevs
        densities = np.nan_to_num(densities, nan=1.0)
        path_probs = (
            np.array(model.start)[paths[:, 0]]
            * transition_probs.prod(axis=1)
            * densities.prod(axis=1)
        )
        expected.extend(path_probs @ paths / path_probs.sum())
    assert model.infer(pa.array(series))[0] == pytest.approx(expected)


def test_regime_model_generalizes_to_unseen_securities(spark):
    rng, true_regimes = random.Random(11), {}

    def simulate_shocks(codes: range):
        rows = []
        for code in map(str, codes):
            part = rng.uniform(0.5, 20)
            calm_stddev = rng.uniform(0.002, 0.01)
            is_turbulent = False
            for day in weekdays(120):
                is_turbulent ^= rng.random() < (0.1 if is_turbulent else 0.04)
                part *= math.exp(rng.gauss(0, calm_stddev * (5 if is_turbulent else 1)))
                true_regimes[code, day] = "turbulent" if is_turbulent else "calm"
                rows.append(row(code, day, part))
        return regimes.build_shock_series(raw_frame(spark, rows))

    model = regimes.fit(materialize(simulate_shocks(range(30))))
    predictions = regimes.label_regimes(simulate_shocks(range(30, 50)), model).collect()
    matches = defaultdict(list)
    for record in predictions:
        actual = true_regimes[record.code, record.reference_date.isoformat()]
        matches[actual].append(record.regime == actual)
    assert len(predictions) == 20 * 120
    assert np.mean(matches["calm"]) > 0.9 and np.mean(matches["turbulent"]) > 0.75


def test_regime_is_assigned_to_every_security_and_date(spark, data_dir):
    result = analytics.volatility_regimes(spark, data_dir).collect()
    change_expr = (
        "part - lag(part) OVER (PARTITION BY code ORDER BY reference_date) AS change"
    )
    changes = fetch(data_dir, f"code, reference_date, {change_expr}", "daily_series")
    assert_same_rows([record[:3] for record in result], changes)
    assert all(0 <= record.turbulent_probability <= 1 for record in result)


def test_daily_quantiles_are_within_rank_error_bound(spark, data_dir):
    clauses = (
        "WHERE cod IS NOT NULL AND day IS NOT NULL AND isfinite(weight) GROUP BY day"
    )
    weights_by_day = dict(
        fetch(data_dir, "day, list_sort(list(weight))", "parsed_rows", clauses)
    )
    result = analytics.approx_daily_quantiles(spark, data_dir).collect()
    assert {day: n for day, n, *_ in result} == {
        day: len(weights) for day, weights in weights_by_day.items()
    }
    for day, n, *estimates in result:
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            ranks = np.flatnonzero(np.array(weights_by_day[day]) == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.001 * n + 1


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    columns = """coalesce(strftime(day, '%Y-%m'), 'all'), count(*),
        count(DISTINCT cod), count(DISTINCT asset), count(DISTINCT (cod, day))"""
    clauses = "WHERE cod IS NOT NULL AND day IS NOT NULL GROUP BY ROLLUP (strftime(day, '%Y-%m'))"
    exact = sorted(fetch(data_dir, columns, "parsed_rows", clauses))
    result = sorted(audits.approx_monthly_coverage(spark, data_dir).collect())
    assert [record[:2] for record in result] == [record[:2] for record in exact]
    assert np.allclose(
        [record[2:] for record in result], [record[2:] for record in exact], rtol=0.05
    )


def test_estimates_and_models_accept_empty_tables(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path, {})
    assert_same_rows(
        audits.approx_monthly_coverage(spark, empty_data_dir), [("all", 0, 0, 0, 0)]
    )
    assert analytics.approx_daily_quantiles(spark, empty_data_dir).isEmpty()
    assert analytics.forecast_next_participation(spark, empty_data_dir).isEmpty()
    assert analytics.volatility_regimes(spark, empty_data_dir).isEmpty()
