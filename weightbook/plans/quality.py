"""Data quality checks for raw data that refining would silently drop, set to null or misorder."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightbook.functions.parsing import (
    is_finite,
    is_percentage,
    parse_day,
    parse_decimal_comma,
)
from weightbook.operators.cleaning import (
    drop_all_null_columns,
    filter_not_null,
    non_null_counts,
)
from weightbook.operators.joins import join_per_key
from weightbook.plans.refine import (
    ESSENTIAL_COLUMNS,
    FRAME_ROWS,
    coded_rows,
    select_declared_columns,
    filter_valid_dates,
    refine,
    standardize,
)
from weightbook.plans.series import SERIES_DAY_KEYS, daily_row_counts, dated_rows
from weightbook.sources.inputs import create_local_df
from weightbook.workspace import materialize

# 2^14 registers give a standard error under 1 percent, and are exact for small counts.
_HLL_LG_CONFIG_K = 14


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Report each raw column's non-null and null counts, and whether refining keeps it."""
    declared = select_declared_columns(raw)
    counts = non_null_counts(declared.withColumn("all_rows", F.lit(True)))
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).cast("long").alias("position"),
            F.col(name).alias("non_null_count"),
            (F.col("all_rows") - F.col(name)).alias("null_count"),
            F.lit(name in ESSENTIAL_COLUMNS).alias("essential"),
        )
        for position, name in enumerate(declared.columns, start=1)
    ]
    is_retained = F.col("essential") | (F.col("non_null_count") > 0)
    return counts.select(F.inline(F.array(*profiles))).withColumn("kept", is_retained)


def stage_schemas(raw: DataFrame) -> DataFrame:
    """Return the schema after each refine stage, which depends on which columns are all null."""
    pruned = drop_all_null_columns(select_declared_columns(raw), ESSENTIAL_COLUMNS)
    stages = {
        "read": select_declared_columns(raw),
        "pruned": pruned,
        "renamed": standardize(pruned),
        "enriched": refine(pruned.filter(F.lit(False))),
    }
    columns = [
        (stage, position, name, data_type)
        for stage, df in stages.items()
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "stage string, position bigint, column_name string, data_type string"
    return create_local_df(raw.sparkSession, columns, schema)


def add_failed_checks(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is empty for valid rows."""

    def is_blank(name: str) -> Column:
        return F.col(name).isNull() | (F.trim(name) == "")

    weight = F.col("_number")
    checks = {
        "no_code": is_blank("cod"),
        "no_ticker": is_blank("asset"),
        "no_date": F.col("date").isNull(),
        "bad_date": F.col("date").isNotNull() & parse_day("date").isNull(),
        "no_part": F.col("part").isNull(),
        "bad_part": F.col("part").isNotNull() & ~is_finite(weight).eqNullSafe(True),
        "part_out_of_range": is_finite(weight) & ~is_percentage(weight),
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    parsed = raw.withColumn("_number", parse_decimal_comma("part"))
    return parsed.withColumn("reasons", reasons).drop("_number")


def daily_quality(raw: DataFrame) -> DataFrame:
    """Count rows, files, securities and null or unparseable values per raw date."""
    is_unparseable = F.col("part").isNotNull() & parse_decimal_comma("part").isNull()
    return raw.groupBy("date").agg(
        parse_day("date").isNotNull().alias("valid_date"),
        F.count("*").alias("row_count"),
        F.count_distinct("object_key").alias("file_count"),
        F.count_distinct("cod").alias("code_count"),
        F.count_if(F.col("cod").isNull()).alias("null_codes"),
        F.count_if(F.col("asset").isNull()).alias("null_tickers"),
        F.count_if(F.col("part").isNull()).alias("null_parts"),
        F.count_if(is_unparseable).alias("unreadable_parts"),
    )


def _normalize_weights(raw: DataFrame) -> DataFrame:
    """Standardize rows and set non-finite weights to null. Adding 0.0 normalizes -0.0 to 0.0."""
    part = F.col("part")
    return standardize(raw).withColumn("part", F.when(is_finite(part), part + 0.0))


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find securities with multiple rows on one date and flag conflicting weights.

    Two distinct counts triple the shuffled rows, so a plain count finds the duplicate keys first.
    """
    normalized = filter_not_null(_normalize_weights(raw), *SERIES_DAY_KEYS)
    duplicate_keys = materialize(
        normalized.groupBy(*SERIES_DAY_KEYS).count().filter("count > 1").drop("count")
    )
    return (
        join_per_key(normalized, duplicate_keys, SERIES_DAY_KEYS, "left_semi")
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("object_key").alias("file_count"),
            F.count_distinct("part").alias("distinct_parts"),
            F.min("part").alias("min_part"),
            F.max("part").alias("max_part"),
        )
        .withColumn("conflicting", F.col("distinct_parts") > 1)
    )


def code_ticker_conflicts(raw: DataFrame) -> DataFrame:
    """Find code-ticker pairs that violate a one-to-one mapping."""
    pairs = materialize(
        filter_not_null(standardize(raw), "code", "ticker")
        .groupBy("code", "ticker")
        .agg(F.count("*").alias("row_count"))
    )
    tickers_per_code = pairs.groupBy("code").agg(F.count("*").alias("tickers_of_code"))
    codes_per_ticker = pairs.groupBy("ticker").agg(
        F.count("*").alias("codes_of_ticker")
    )
    cardinalities = join_per_key(
        join_per_key(pairs, tickers_per_code, ["code"], "left"),
        codes_per_ticker,
        ["ticker"],
    )
    return cardinalities.filter(
        (F.col("tickers_of_code") > 1) | (F.col("codes_of_ticker") > 1)
    )


def symbol_variants(raw: DataFrame) -> DataFrame:
    """Find codes that differ from a more frequent code only in case or surrounding spaces.

    Each variant forms a separate series, so its rows are missing from the window frames of the
    canonical ``usual_code``. Frequency ties go to the variant that sorts first.
    """
    variants = materialize(
        coded_rows(raw)
        .groupBy("code")
        .agg(F.count("*").alias("row_count"))
        .withColumn("symbol", F.upper(F.trim("code")))
    )
    most_frequent = F.min(F.struct(F.negative("row_count").alias("rarity"), "code"))
    canonical_codes = variants.groupBy("symbol").agg(
        most_frequent["code"].alias("usual_code"),
        (-most_frequent["rarity"]).alias("usual_row_count"),
    )
    return (
        join_per_key(variants, canonical_codes, ["symbol"])
        .filter(F.col("code") != F.col("usual_code"))
        .drop("symbol")
    )


def resent_files(raw: DataFrame) -> DataFrame:
    """Find files with the same date and securities as an earlier, original file.

    A new object key overwrites nothing, so rows from both files end up in the window frames.
    ``revised`` flags differing weights. Files are compared by hashes that ignore row order and
    duplicate rows.
    """

    def fingerprint(*columns: str) -> Column:
        return F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(2))
        )

    file_keys = ["reference_date", "object_key"]
    first_landed_at = F.min("landed_at").alias("landed_at")
    files = materialize(
        filter_not_null(standardize(raw), *SERIES_DAY_KEYS)
        .groupBy(*file_keys, "code", "part")
        .agg(first_landed_at)
        .groupBy(*file_keys, "code")
        .agg(first_landed_at, F.bit_xor(F.xxhash64("part")).alias("parts"))
        .groupBy(*file_keys)
        .agg(
            first_landed_at,
            fingerprint("code").alias("securities"),
            fingerprint("code", "parts").alias("weights"),
        )
    )
    portfolio_keys = ["reference_date", "securities"]
    earliest_file = F.min(F.struct("landed_at", "object_key", "weights"))
    originals = files.groupBy(*portfolio_keys).agg(earliest_file.alias("original"))
    return (
        join_per_key(files, originals, portfolio_keys)
        .filter(F.col("object_key") != F.col("original.object_key"))
        .select(
            "reference_date",
            "object_key",
            F.col("original.object_key").alias("original_key"),
            (F.col("weights") != F.col("original.weights")).alias("revised"),
        )
    )


def frame_span_audit(raw: DataFrame, max_span_days: int = 14) -> DataFrame:
    """Count each security's window frames that are incomplete, repeat a date or span too many days.

    Frames are equivalent from a date's seventh row onward, so each date is exploded to at most
    seven rows, with the last weighted to represent the rest. This bounds the size of a security's
    window partition by the number of dates.
    """
    reference_date = F.col("reference_date")
    copy_no = F.col("copy")
    copy_numbers = F.sequence(F.lit(1), F.least("row_count", F.lit(FRAME_ROWS)))
    daily_counts = daily_row_counts(raw).withColumn(
        "valid_day", parse_day(reference_date)
    )
    exploded = daily_counts.withColumn("copy", F.explode(copy_numbers))
    series_window = Window.partitionBy("code").orderBy(reference_date, copy_no)
    frame = series_window.rowsBetween(1 - FRAME_ROWS, 0)
    frame_without_first_row = series_window.rowsBetween(2 - FRAME_ROWS, 0)
    span_days = F.datediff(
        F.max("valid_day").over(frame), F.min("valid_day").over(frame)
    )
    frames = exploded.select(
        "code",
        reference_date,
        F.when(copy_no == FRAME_ROWS, F.col("row_count") - copy_no + 1)
        .otherwise(1)
        .alias("alike"),
        (F.row_number().over(series_window) < FRAME_ROWS).alias("short"),
        F.bool_or((copy_no > 1) & reference_date.isNotNull())
        .over(frame_without_first_row)
        .alias("crowded"),
        F.coalesce(span_days, F.lit(0)).cast("long").alias("span"),
    )

    def count_frames_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("alike")).otherwise(0))

    return (
        frames.filter(reference_date.isNotNull())
        .groupBy("code")
        .agg(
            F.sum("alike").alias("frames"),
            count_frames_if(F.col("short")).alias("short_frames"),
            count_frames_if(F.col("crowded")).alias("crowded_frames"),
            count_frames_if(F.col("span") > max_span_days).alias("stretched_frames"),
            F.max("span").alias("max_span_days"),
        )
    )


def file_weight_check(raw: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Check that each portfolio file has no missing weights and sums to 100 within tolerance."""
    is_within_tolerance = F.col("total_part").between(100 - tolerance, 100 + tolerance)
    return (
        _normalize_weights(raw)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("part").isNull()).alias("missing_parts"),
            F.round(F.sum("part"), 6).alias("total_part"),
        )
        .withColumn("balanced", (F.col("missing_parts") == 0) & is_within_tolerance)
    )


def arrival_lateness(raw: DataFrame, grace_days: int = 1) -> DataFrame:
    """Report arrival delays per trading day and count uploads too late for next-day charts."""
    uploads = (
        standardize(raw).groupBy("reference_date", "object_key", "landed_at").count()
    )
    delay_days = F.datediff(F.col("landed_at").cast("date"), "reference_date").cast(
        "long"
    )
    return (
        filter_valid_dates(uploads)
        .groupBy("reference_date")
        .agg(
            F.count("*").alias("uploads"),
            F.count_if(delay_days > grace_days).alias("late_uploads"),
            F.sum(F.when(delay_days > grace_days, F.col("count")).otherwise(0)).alias(
                "late_rows"
            ),
            F.max(delay_days).alias("max_delay_days"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def approx_monthly_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct securities, issuers and code-day partitions per month and overall.

    The overall row, ``all``, merges the monthly HyperLogLog sketches, so the input is read once.
    """
    # Hash the values first, because HLL sketches skip empty strings.
    hashed_keys = {
        "codes": F.xxhash64("code"),
        "tickers": F.when(F.col("ticker").isNotNull(), F.xxhash64("ticker")),
        "code_days": F.xxhash64("code", "reference_date"),
    }
    monthly = (
        dated_rows(raw)
        .groupBy(F.trunc("reference_date", "month").alias("period"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
        .withColumn("period", F.date_format("period", "yyyy-MM"))
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in hashed_keys),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in hashed_keys}
    return monthly.unionByName(overall).withColumns(estimates).fillna(0)
