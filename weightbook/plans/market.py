"""Comparisons across securities: movers, turnover, concentration, correlation and lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.functions.parsing import is_finite
from weightbook.functions.statistics import round_to_six_decimals
from weightbook.operators.cleaning import filter_computed, filter_not_null
from weightbook.operators.components import connected_components
from weightbook.operators.joins import join_lookup, join_per_key
from weightbook.operators.ranking import top_n_per_group
from weightbook.operators.running import add_running_totals
from weightbook.plans.dashboard import Watchlist, filter_watchlist
from weightbook.plans.refine import coded_rows
from weightbook.plans.series import (
    daily_window,
    daily_series,
    dated_rows,
    join_calendar,
    trading_calendar,
    filter_valid_weights,
)
from weightbook.workspace import materialize

DAILY_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_changes(raw: DataFrame, *columns: str) -> DataFrame:
    """Compute each security's weight ``change`` where it appears on consecutive trading days.

    Changes are rounded to six decimals so that floating-point error does not break ties.
    """
    daily_weights = join_calendar(
        daily_series(raw, "part", *columns), trading_calendar(filter_valid_weights(raw))
    )
    is_consecutive = F.lag("day_no").over(daily_window()) == F.col("day_no") - 1
    change = F.when(
        is_consecutive,
        round_to_six_decimals(F.col("part") - F.lag("part").over(daily_window())),
    )
    changes = daily_weights.select(
        "reference_date", "code", *columns, "part", change.alias("change")
    )
    return filter_not_null(changes, "change")


def top_movers(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the securities with the largest weight gains and losses on each trading day."""
    changes = (
        daily_changes(raw, "ticker")
        .filter(F.col("change") != 0)
        .withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    )
    ranked = top_n_per_group(
        changes,
        ["reference_date", "direction"],
        [F.abs("change").desc(), "code"],
        top_n,
    )
    return ranked.select(
        "reference_date", "direction", "position", "code", "ticker", "part", "change"
    )


def turnover(raw: DataFrame) -> DataFrame:
    """Compute daily weight turnover and counts of securities that entered, exited or stayed.

    A single window per security finds the adjacent trading days. Each row emits an ``entered`` or
    ``stayed`` event for its own day, plus ``exited`` for the next if the security is absent then.
    """
    calendar = trading_calendar(filter_valid_weights(raw))
    day_no, part = F.col("day_no"), F.col("part")
    daily_weights = join_calendar(daily_series(raw, "part"), calendar).select(
        day_no,
        part,
        F.when(
            F.lag(day_no).over(daily_window()) == day_no - 1,
            F.lag(part).over(daily_window()),
        ).alias("was"),
        F.lead(day_no).over(daily_window()).eqNullSafe(day_no + 1).alias("continues"),
    )
    holding_event = F.struct(
        day_no,
        F.when(F.col("was").isNull(), "entered").otherwise("stayed").alias("kind"),
        F.abs(part - F.coalesce("was", F.lit(0.0))).alias("moved"),
    )
    exit_event = F.struct(
        (day_no + 1).alias("day_no"), F.lit("exited").alias("kind"), part.alias("moved")
    )
    event_types = ("entered", "exited", "stayed")
    events = F.when(F.col("continues"), F.array(holding_event)).otherwise(
        F.array(holding_event, exit_event)
    )
    totals = (
        daily_weights.select(F.inline(events))
        .groupBy("day_no")
        .agg(
            *(
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in event_types
            ),
            (F.sum("moved") / 2).alias("turnover"),
        )
    )
    previous_dates = calendar.select(
        (day_no + 1).alias("day_no"), F.col("reference_date").alias("previous_date")
    )
    return (
        totals.join(F.broadcast(calendar), "day_no")
        .join(F.broadcast(previous_dates), "day_no")
        .select("reference_date", "previous_date", *event_types, "turnover")
    )


def concentration(raw: DataFrame) -> DataFrame:
    """Compute the daily Herfindahl index and the weight share of the top ten securities."""
    weights = daily_series(raw, "part").select("reference_date", "part")
    totals = weights.groupBy("reference_date").agg(
        F.count("*").alias("code_count"),
        F.sum("part").alias("total_part"),
        F.sum(F.col("part") * F.col("part")).alias("squares"),
    )
    top10_totals = (
        top_n_per_group(weights, ["reference_date"], [F.desc("part")], 10)
        .groupBy("reference_date")
        .agg(F.sum("part").alias("top10"))
    )
    return totals.join(top10_totals, "reference_date").select(
        "reference_date",
        "code_count",
        "total_part",
        F.try_divide("squares", F.col("total_part") * F.col("total_part")).alias(
            "herfindahl"
        ),
        # Summation order differs, so floating-point error can push the top-ten sum above the total.
        F.try_divide(F.least("top10", "total_part"), "total_part").alias("top10_share"),
    )


def watchlist_correlations(
    raw: DataFrame, watchlist: Watchlist, min_days: int = 20
) -> DataFrame:
    """Compute Pearson correlations of daily changes between watchlist securities and all others."""
    changes = materialize(daily_changes(raw).drop("part"))
    watchlist_changes = filter_watchlist(changes, watchlist).withColumnsRenamed(
        {"code": "watched_code", "change": "watched_change"}
    )
    both_have_variance = (F.min("change") < F.max("change")) & (
        F.min("watched_change") < F.max("watched_change")
    )
    # The built-in correlation fails on a constant series in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop("watched_change", "change"),
        F.stddev_pop("watched_change") * F.stddev_pop("change"),
    )
    return (
        join_lookup(changes, watchlist_changes, ["reference_date"])
        .filter(F.col("code") != F.col("watched_code"))
        .groupBy("watched_code", "code")
        .agg(
            F.count("*").alias("common_days"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("common_days") >= min_days)
    )


def accumulated_participation(raw: DataFrame) -> DataFrame:
    """Rank each portfolio file's securities by descending weight and add the cumulative weight."""
    holdings = filter_valid_weights(raw).select(
        "object_key", "code", "part", F.negative("part").alias("heaviest_first")
    )
    increments = {"position": F.lit(1), "accumulated_part": F.col("part")}
    running_totals = add_running_totals(
        holdings, ["object_key"], ["heaviest_first", "code"], increments
    )
    return running_totals.select(
        "object_key", "position", "code", "part", "accumulated_part"
    )


def approx_daily_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate five weight quantiles per day, with a rank error of at most ``n / accuracy``."""
    percentiles = F.percentile_approx("part", list(DAILY_QUANTILES.values()), accuracy)
    quantile_columns = [
        F.col("sketch")[index].alias(name) for index, name in enumerate(DAILY_QUANTILES)
    ]
    return (
        filter_computed(dated_rows(raw), "part", is_finite)
        .groupBy("reference_date")
        .agg(F.count("*").alias("n"), percentiles.alias("sketch"))
        .select("reference_date", "n", *quantile_columns)
    )


def issuer_lineage(raw: DataFrame) -> DataFrame:
    """Group securities into families: connected components linked by shared issuer names.

    Each security gets an edge only to the minimum code for each of its names, which yields the
    same components as linking all pairs.
    """
    code_tickers = coded_rows(raw).select(
        "code", F.nullif("ticker", F.lit("")).alias("ticker")
    )
    code_tickers = materialize(code_tickers.distinct())
    anchors = (
        filter_not_null(code_tickers, "ticker")
        .groupBy("ticker")
        .agg(F.min("code").alias("anchor"))
    )
    components = connected_components(
        join_per_key(code_tickers, anchors, ["ticker"]).select("code", "anchor")
    )

    def add_family(codes: DataFrame) -> DataFrame:
        joined = codes.toDF("code").join(
            components.toDF("code", "root"), "code", "left"
        )
        return joined.select("code", F.coalesce("root", "code").alias("family"))

    members = materialize(add_family(code_tickers.select("code").distinct()))
    code_counts = members.groupBy("family").agg(F.count("*").alias("family_codes"))
    ticker_counts = (
        add_family(anchors.select("anchor"))
        .groupBy("family")
        .agg(F.count("*").alias("family_tickers"))
    )
    family_sizes = code_counts.join(ticker_counts, "family", "left").fillna(0)
    return join_per_key(members, family_sizes, ["family"])
