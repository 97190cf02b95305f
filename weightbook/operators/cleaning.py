"""Column validation, null profiling and null filtering."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail fast with a ``MissingColumnsError`` listing any missing required columns."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(
            f"The input lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_computed(
    df: DataFrame, column: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Filter on an expensive computed column, evaluating it only once per row.

    Predicate pushdown inlines the column's expression into each filter condition, so a parser
    would run up to four times. A single-element ``explode`` acts as a pushdown barrier.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(
        predicate(F.col(column))
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the non-null count of each column."""
    return df.agg(*(F.count(name).alias(name) for name in df.columns))


def drop_all_null_columns(df: DataFrame, protected: Collection[str] = ()) -> DataFrame:
    """Drop columns that are entirely null. ``protected`` columns are kept and not scanned."""
    unprotected_df = df.drop(*protected)
    if not unprotected_df.columns:
        return df
    counts = non_null_counts(unprotected_df).first()
    return df.drop(*(name for name in unprotected_df.columns if counts[name] == 0))
