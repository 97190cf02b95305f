"""Raw data quality reports and storage audits."""

from pyspark.sql import DataFrame, SparkSession

from weightbook.plans import quality, storage
from weightbook.sources.inputs import read_raw, read_table


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and null values per raw column, and flag the columns kept by refinement."""
    return quality.column_null_profile(read_raw(spark, data_dir))


def stage_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema after each refinement stage."""
    return quality.stage_schemas(read_raw(spark, data_dir))


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, files, securities and missing or unparseable values per raw date."""
    return quality.daily_quality(read_raw(spark, data_dir))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate security/date keys, distinguishing exact duplicates from conflicts."""
    return quality.find_duplicate_keys(read_raw(spark, data_dir))


def code_ticker_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between codes (the key for statistics) and tickers (the chart labels)."""
    return quality.code_ticker_conflicts(read_raw(spark, data_dir))


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled codes that split a security's series, each with its canonical spelling."""
    return quality.symbol_variants(read_raw(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolio files re-uploaded under a new key, as duplicates or with revised weights."""
    return quality.resent_files(read_raw(spark, data_dir))


def frame_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per security how often a seven-row window frame does not span seven days."""
    return quality.frame_span_audit(read_raw(spark, data_dir))


def file_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the weights in each portfolio file sum to 100."""
    return quality.file_weight_check(read_raw(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file arrival delays per trading day."""
    return quality.arrival_lateness(read_raw(spark, data_dir))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct security, issuer and refined partition counts per month and overall."""
    return quality.approx_monthly_coverage(read_raw(spark, data_dir))


def stray_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files under the raw table root that are ignored, misplaced or unreadable."""
    return storage.stray_raw_files(read_table(spark, data_dir, "raw_objects"))


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with stored files to find missing notifications and missing files."""
    notifications = read_table(spark, data_dir, "arrival_events")
    return storage.reconcile_arrivals(
        notifications, read_table(spark, data_dir, "raw_objects")
    )


def refined_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize code/date partitions and file sizes per security to identify small files."""
    return storage.summarize_refined_storage(
        read_table(spark, data_dir, "refined_objects")
    )
