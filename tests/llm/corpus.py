"""Helpers for building small test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightbook.llm.tokens import WORD_PATTERN
from weightbook.sources.inputs import create_local_df

# Names that collide with the operators' temporary columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "doc",
    "node",
    "rank",
    "key",
    "_key",
    "_entry",
    "_annotation",
    "_salt",
    "a.b",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(2, 9) for _ in range(n_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in word_lengths)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns an operator must preserve and output columns it must overwrite."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*PASSTHROUGH_COLUMNS, *output_columns)}
    )


def assert_passthrough_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])
