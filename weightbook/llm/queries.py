"""Queries that run each corpus operator on its full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.llm import (
    decontamination,
    html_extraction,
    language,
    license_scan,
    mixing,
    near_duplicates,
    quality,
    repeated_lines,
    repeated_passages,
    secret_scan,
    tables,
)
from weightbook.llm.frames import join_lookup_table, store
from weightbook.llm.page_examples import generate_labeled_pages
from weightbook.llm.secret_examples import label_secret_examples
from weightbook.llm.secret_patterns import PATTERNS

# DuckDB query for the ``source_mix`` columns that do not depend on sampling. The final words per
# unit of weight is the maximum over all prefixes of sources, in the order they reach their cap.
MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER filled, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS level
    FROM sources
    WINDOW filled AS (
        ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    docs = tables.read(spark, data_dir, "documents")
    grouped = near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilarityRule(min_percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and holding out the rest."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = tables.read(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    filters = language.fit_language_filters(docs.filter(~F.col("held_out")))
    predicted = language.identify_language(docs, filters)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and flags, using those labeled good as the target."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        tables.read(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    trusted_docs = join_lookup_table(docs, store(trusted_ids.distinct()), ["doc_id"])
    return quality.score_quality(
        docs, quality.fit_log_ratios(docs, trusted_docs)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the most restrictive license among them."""
    scanned = license_scan.find_licenses(tables.read(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "category", "notices")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and a 2x cap per source."""
    return mixing.plan_copies(
        docs, mixing.cycled_weights((5, 2, 1)), budget=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_training_mix(tables.read(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning all spans plus pattern match counts and a digest.

    A span covers the full match, so an assignment's span starts at its keyword.
    """
    docs = tables.read(spark, data_dir, "documents")
    tagger = secret_scan.fit_secret_tagger(label_secret_examples(docs))
    kind_order = F.lit([*PATTERNS, secret_scan.TAGGED_KIND])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def build_sort_key(finding: Column) -> Column:
        formatted = F.concat_ws(
            ":", finding.kind, finding.match_start, finding.end
        ).alias("spelled")
        rank = F.array_position(kind_order, finding.kind).alias("rank")
        return F.struct(finding.match_start.alias("start"), rank, formatted)

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, build_sort_key))["spelled"], ","
        )

    return secret_scan.find_secrets(docs, tagger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = tables.read(spark, data_dir, "pages")
    extractor = html_extraction.fit_text_extractor(generate_labeled_pages(pages))
    extracted = html_extraction.extract_main_text(pages, extractor)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appeared earlier in the corpus from each document."""
    cleaned = repeated_lines.remove_repeated_lines(
        tables.read(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select("doc_id", "text", n_removed, "longest_run")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report coverage of the best match."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and return per-document counts and digests."""
    docs = tables.read(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
