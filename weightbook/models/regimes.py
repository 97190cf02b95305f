"""Calm and turbulent volatility regimes, learned jointly from all securities' daily changes.

A single hidden Markov model is fitted by expectation-maximisation. Each task scores the series in
its partition, whose lengths are bounded by the number of calendar days, and Spark sums eleven
statistics per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.models import markov
from weightbook.models.markov import PhaseModel
from weightbook.plans.series import daily_window, daily_series
from weightbook.workspace import materialize

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markov)

INITIAL_MODEL = PhaseModel([0.8, 0.2], [[0.95, 0.05], [0.15, 0.85]], [0.8, 2.0])

# Median absolute value of a standard normal variable.
_HALF_NORMAL_MEDIAN = 0.6745


def build_shock_series(raw_df: DataFrame, max_shock: float = 4.0) -> DataFrame:
    """Build one row per security with date-ordered ``days`` (date and change) and ``shocks``.

    A shock is the magnitude of the relative change from the previous row, normalised by the
    security's typical change, and is null on the first day. Normalising lets securities with
    different weights and volatilities share a model. Shocks are capped at ``max_shock`` so that
    one mistyped weight cannot outweigh weeks of observations.
    """
    prev_weight = F.lag("part").over(daily_window())
    change = F.col("part") - prev_weight
    relative_change = F.coalesce(
        F.try_divide(2 * change, F.col("part") + prev_weight), F.lit(0.0)
    )
    changes = daily_series(raw_df, "part").withColumns(
        {"change": change, "relative": relative_change}
    )
    # Exclude unchanged days, otherwise the median would be zero for a rarely updated weight.
    median_change = F.median(F.nullifzero(F.abs("relative"))).over(
        Window.partitionBy("code")
    )
    shock = F.least(
        F.zeroifnull(F.abs("relative") * _HALF_NORMAL_MEDIAN / median_change),
        F.lit(max_shock),
    )
    day_struct = F.struct("reference_date", "change", "shock")
    return (
        changes.withColumn("shock", F.when(F.col("change").isNotNull(), shock))
        .groupBy("code")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .withColumn("shocks", F.col("days.shock"))
    )


def fit(series: DataFrame, tolerance: float = 2e-4, max_steps: int = 500) -> PhaseModel:
    """Run EM until the log-likelihood per observation improves by less than ``tolerance``."""
    non_constant_series = series.filter(F.array_max("shocks") > 0).select("shocks")
    model = INITIAL_MODEL
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        stats = _sum_sufficient_statistics(non_constant_series, model)
        if not stats.size:
            return model
        model, log_likelihood = PhaseModel.from_evidence(stats)
        if log_likelihood - prev_log_likelihood < tolerance:
            return model
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"The phase model had not settled after {max_steps} steps")


def label_regimes(series: DataFrame, model: PhaseModel) -> DataFrame:
    """Return one row per security and day with the most likely ``regime`` given the full series."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shocks = batch["shocks"]
            probabilities = pa.ListArray.from_arrays(
                shocks.offsets, model.infer(shocks)[0]
            )
            yield batch.append_column("chances", probabilities)

    scored = series.mapInArrow(
        score_batches, f"{series.schema.toDDL()}, chances array<double>"
    )
    return scored.select("code", F.inline(F.arrays_zip("days", "chances"))).select(
        "code",
        "days.reference_date",
        "days.change",
        F.when(F.col("chances") > 0.5, "turbulent").otherwise("calm").alias("regime"),
        F.col("chances").alias("turbulent_probability"),
    )


def volatility_regimes(raw_df: DataFrame, max_shock: float = 4.0) -> DataFrame:
    """Fit the regime model on the raw data and use it to label the same data."""
    series = materialize(build_shock_series(raw_df, max_shock))
    return label_regimes(series, fit(series))


def _sum_sufficient_statistics(series: DataFrame, model: PhaseModel) -> np.ndarray:
    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = model.infer(batch["shocks"])[1]
            yield pa.record_batch({"item": np.arange(len(stats)), "amount": stats})

    totals = (
        series.mapInArrow(compute_stats, "item long, amount double")
        .groupBy("item")
        .sum("amount")
    )
    return np.array([total for _, total in sorted(totals.collect())])
