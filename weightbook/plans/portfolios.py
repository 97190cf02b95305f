"""Portfolio holdings, missing uploads and similarity between portfolios.

File names do not identify the portfolio, so it is looked up in the sender register, which has one
row per file.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.parsing import day_before, is_percentage, parse_day
from weightbook.operators.cleaning import filter_computed, filter_not_null
from weightbook.operators.joins import join_per_key
from weightbook.operators.ranking import top_n_per_group
from weightbook.plans.refine import coded_rows
from weightbook.workspace import materialize


def build_holdings(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Return the securities and weights from the latest upload per portfolio and valid date.

    A resent file fully replaces the earlier one, even if its rows are missing or unparseable.
    Duplicate codes within a file resolve to the maximum weight in the range 0 to 100.
    """
    upload_keys = ["date", "object_key", "landed_at"]
    uploads = raw.select(*upload_keys).distinct().filter(parse_day("date").isNotNull())
    latest_uploads = materialize(
        uploads.join(filter_not_null(register, "portfolio_id"), "object_key")
        .groupBy("portfolio_id", "date")
        .agg(F.max(F.struct("landed_at", "object_key")).alias("last"))
        .select("portfolio_id", "date", "last.*")
    )
    latest_rows = coded_rows(
        join_per_key(
            raw.select(*upload_keys, "cod", "part"), latest_uploads, upload_keys
        )
    )
    return (
        filter_computed(latest_rows, "part", is_percentage)
        .groupBy("portfolio_id", "reference_date", "code", "object_key")
        .agg(F.max("part").alias("part"))
        .withColumn("reference_date", F.col("reference_date").cast("date"))
        .select("portfolio_id", "reference_date", "code", "part", "object_key")
    )


def find_missing_uploads(
    raw: DataFrame, register: DataFrame, calendar: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find trading days with no file, after each portfolio's first delivery and before ``as_of``.

    ``days_missing`` is the number of trading days since ``last_delivered``.
    """
    # One row per valid date, so the calendar is small enough for one task and for a broadcast.
    trading_days = F.broadcast(
        calendar.select("date", parse_day("date").alias("day"))
        .distinct()
        .filter(F.col("day") <= day_before(as_of).cast("date"))
        .withColumn("number", F.row_number().over(Window.orderBy("day")).cast("long"))
        .withColumn("n_days", F.count("*").over(Window.partitionBy()))
    )
    files = raw.select("object_key", "date").distinct()
    deliveries = files.join(filter_not_null(register, "portfolio_id"), "object_key")
    next_delivery_day_no = F.lead("number").over(
        Window.partitionBy("portfolio_id").orderBy("number")
    )
    gaps = (
        deliveries.select("portfolio_id", "date")
        .distinct()
        .join(trading_days, "date")
        .withColumn(
            "silence", F.coalesce(next_delivery_day_no - 1, "n_days") - F.col("number")
        )
        .filter(F.col("silence") > 0)
        .withColumn("days_missing", F.explode(F.sequence(F.lit(1), "silence")))
        .selectExpr(
            "portfolio_id",
            "day AS last_delivered",
            "days_missing",
            "number + days_missing AS number",
        )
    )
    return gaps.join(trading_days, "number").select(
        "portfolio_id",
        F.col("day").alias("reference_date"),
        "last_delivered",
        "days_missing",
    )


def get_latest_holdings(holdings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter ``build_holdings`` output to each portfolio's latest date before ``as_of``."""
    prior_holdings = holdings.filter(
        F.col("reference_date") <= day_before(as_of).cast("date")
    )
    latest_dates = prior_holdings.groupBy("portfolio_id").agg(
        F.max("reference_date").alias("reference_date")
    )
    return join_per_key(prior_holdings, latest_dates, latest_dates.columns, "left_semi")


def find_nearest_portfolios(holdings: DataFrame, top_n: int = 5) -> DataFrame:
    """For each portfolio, find the ``top_n`` others with the largest positive ``overlap``.

    Overlap is the sum of the smaller of the two weights over common codes; ties go to the lower
    id. A code held by every portfolio would make the self-join a cross join, so each portfolio's
    most widely held code is excluded from it. This still finds every pair with at least two common
    codes. A pair with only one can reach the top N only if it does so within that code, which
    leaves few candidates per code.
    """
    holdings = materialize(holdings.select("portfolio_id", "code", "part"))
    holder_counts = (
        holdings.groupBy("code")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_holdings = materialize(join_per_key(holdings, holder_counts, ["code"]))
    pair_keys = ["portfolio_id", "other_portfolio_id"]
    candidates = _find_multi_code_pairs(shared_holdings).select(*pair_keys)
    candidates = candidates.union(
        _top_candidates_per_code(shared_holdings, top_n).select(*pair_keys)
    )
    candidates = materialize(candidates.distinct())

    candidate_holdings = candidates.join(shared_holdings, "portfolio_id")
    # Decimal sums are exact, so both directions of a pair round to the same value.
    min_weight = F.least("part", "other_part").cast("decimal(28, 18)")
    overlaps = (
        join_per_key(
            candidate_holdings,
            _alias_as_other(shared_holdings),
            ["other_portfolio_id", "code"],
        )
        .groupBy(*pair_keys)
        .agg(
            F.round(F.sum(min_weight), 6).cast("double").alias("overlap"),
            F.count("*").alias("common_codes"),
        )
        .filter(F.col("overlap") > 0)
    )
    ranked = top_n_per_group(
        overlaps, ["portfolio_id"], [F.desc("overlap"), "other_portfolio_id"], top_n
    )
    return ranked.select("portfolio_id", "position", *overlaps.columns[1:])


def _alias_as_other(holdings: DataFrame) -> DataFrame:
    return holdings.selectExpr(
        "portfolio_id AS other_portfolio_id", "code", "part AS other_part"
    )


def _find_multi_code_pairs(shared_holdings: DataFrame) -> DataFrame:
    most_held_code = F.max(F.struct("holders", "code"))["code"].alias("code")
    excluded_keys = shared_holdings.groupBy("portfolio_id").agg(most_held_code)
    remaining = join_per_key(
        shared_holdings, excluded_keys, excluded_keys.columns, "left_anti"
    )
    return remaining.join(_alias_as_other(remaining), "code").filter(
        "portfolio_id != other_portfolio_id"
    )


def _top_candidates_per_code(shared_holdings: DataFrame, top_n: int) -> DataFrame:
    """For each holder of a code, find the ``top_n`` others by overlap in that code alone.

    A holder is dominated by any other with an equal or greater weight and a lower id. One dominated
    by more than ``top_n`` others can never rank, so only the first ``top_n + 1`` Pareto fronts
    are kept as candidates.
    """
    candidates = top_n_per_group(
        shared_holdings, ["code", "part"], ["portfolio_id"], top_n + 1
    )
    weight_desc_window = Window.partitionBy("code").orderBy(
        F.desc("part"), "portfolio_id"
    )
    candidates = candidates.withColumn("unpeeled", F.col("portfolio_id"))
    for _ in range(top_n + 1):
        is_dominated = F.col("unpeeled") > F.min("unpeeled").over(weight_desc_window)
        candidates = candidates.withColumn(
            "unpeeled", F.when(is_dominated, F.col("portfolio_id"))
        )
    other_holdings = materialize(
        _alias_as_other(candidates.filter(F.col("unpeeled").isNull()))
    )
    pairs = join_per_key(shared_holdings, other_holdings, ["code"]).filter(
        "portfolio_id != other_portfolio_id"
    )
    order_by = [F.round(F.least("part", "other_part"), 6).desc(), "other_portfolio_id"]
    return top_n_per_group(pairs, ["portfolio_id", "code"], order_by, top_n)
