"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table
directory. It receives the full output of the previous stage, and its result is checkpointed to
shared storage, so executor loss never recomputes an earlier stage. With ``run_with_checkpoints``,
completed stages also survive an application failure.

All stages preserve their input columns, regardless of name; the last adds or replaces ``copy``.
Empty tables pass through, and texts are never truncated. The first stage drops null and empty
texts, which later stages would leave unchanged. Duplicate rows are treated identically until the
third stage deduplicates them. Ties are broken by ascending document id, with nulls last.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    repeated_lines,
    tables,
)
from weightbook.llm.queries import plan_training_mix
from weightbook.llm.tokens import WORD_PATTERN
from weightbook.session import build_session
from weightbook.sources import filesystem
from weightbook.workspace import create_scratch_dir, scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_MARKER = "_INPUT"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no labelled language, including nulls and texts without letters.

    A null ``lang`` is filled with the predicted language.
    """
    filters = language.fit_language_filters(docs)
    recognized_df = language.identify_language(_pack_columns(docs), filters).filter(
        "recognized"
    )
    return _unpack_columns(recognized_df, lang=F.coalesce("row.lang", "lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Unmodified documents are kept, even if empty.
    """
    is_unchanged = F.size("removed_lines") == 0
    cleaned_df = repeated_lines.remove_repeated_lines(_pack_columns(docs))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return _unpack_columns(filtered_df, n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.decontaminate(docs, tables.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` is the copy index."""
    mixed_df = mixing.explode_copies(plan_training_mix(_pack_columns(docs)))
    return _unpack_columns(mixed_df, copy=F.col("copy"))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training mix."""
    return run_with_checkpoints(spark, sf_dir, create_scratch_dir(spark, "stages"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and skip completed stages.

    A stage is complete once its directory has a marker file recording its input path. Output with
    a missing or mismatched marker is neither read nor modified. Tables are identified only by path,
    so use a new ``work_dir`` when they change. Intermediate tables are released after each stage.
    """
    docs = tables.read(spark, sf_dir, "documents")
    origin = filesystem.qualify_path(spark, sf_dir)
    work_dir = filesystem.qualify_path(spark, work_dir)
    for name, stage in STAGES:
        attempt_dir = _find_completed_attempt(spark, f"{work_dir}/{name}", origin)
        if attempt_dir is None:
            attempt_dir, _ = filesystem.create_temp_dir(
                spark, f"{work_dir}/{name}", "attempt", remove_on_exit=False
            )
            with scope():
                stage(spark, docs, sf_dir).write.parquet(f"{attempt_dir}/documents")
            filesystem.write_text(spark, f"{attempt_dir}/{_INPUT_MARKER}", origin)
        docs = spark.read.parquet(f"{attempt_dir}/documents")
        origin = attempt_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the training mix"
    )
    parser.add_argument(
        "--work", help="folder that keeps the stages' results for a rerun"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if filesystem.exists(spark, args.target):
        parser.error(f"{args.target} exists already")
    mix_df = (
        run_with_checkpoints(spark, args.data, args.work)
        if args.work
        else run(spark, args.data)
    )
    mix_df.write.parquet(args.target)


def _find_completed_attempt(
    spark: SparkSession, stage_dir: str, origin: str
) -> str | None:
    for name in sorted(filesystem.iter_child_names(spark, stage_dir)):
        if filesystem.read_text(spark, f"{stage_dir}/{name}/{_INPUT_MARKER}") == origin:
            return f"{stage_dir}/{name}"
    return None


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the rest into a struct to avoid name collisions."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "source", row_struct.alias("row"))


def _unpack_columns(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    row_struct = F.col("row").withField("text", F.col("text"))
    for name, value in overrides.items():
        row_struct = row_struct.withField(name, value)
    return packed_df.select(row_struct.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
