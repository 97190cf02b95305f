"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weightbook.llm.tokens import iter_text_chunks
from weightbook.operators.joins import join_per_key
from weightbook.session import preferring, set_conf_if_missing
from weightbook.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.weightbook.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

KEY_TYPE = "struct<id: long, digest: long>"

_MAX_ID = 2**63 - 1
_ROWS_PER_BATCH = 4_096
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default a batch of texts is tens of megabytes, and the JVM and Python hold multiple copies.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its now unused shuffle files."""
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document key that sorts by id, with null ids last."""
    doc_id = F.col(id_col).cast("long")
    text = F.col(text_col).cast("string")
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text, text.isNull(), doc_id.isNull()).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the ``doc`` key and ``text``, to avoid column name collisions in operators."""
    text = F.col(text_col).cast("string")
    return docs.select(document_key(id_col, text_col).alias("doc"), text.alias("text"))


def id_from_key(key: Column) -> Column:
    """Extract the id from a document key."""
    return F.nullif(key["id"], F.lit(_MAX_ID))


def uniform(*cols: Column | str, seed: int = 0) -> Column:
    """Hash the columns and seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct training rows, selected and ordered by content hash."""
    sample_key = uniform(*df.columns)
    # Filter first so the final task does not have to merge the top rows of every partition.
    return (
        df.where(sample_key * df.count() < 2 * size)
        .distinct()
        .orderBy(sample_key)
        .limit(size)
    )


def annotate(df: DataFrame, text_col: str, kernel: Kernel, schema: str) -> DataFrame:
    """Add the columns that ``kernel`` computes from chunks of texts, with one value per text.

    Only the text column is sent to Python. The kernel receives chunks of bounded size, with nulls
    converted to empty strings and invalid UTF-8 bytes to replacement characters.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                values = kernel(chunk)
                columns = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    kernel_udf = F.arrow_udf(run, result_type).asNondeterministic()
    set_conf_if_missing(df.sparkSession, _SMALL_BATCH_CONF)
    annotation_col = unique_column_name(df, "_annotation")
    return (
        df.withColumn(
            annotation_col,
            kernel_udf(F.make_valid_utf8(F.col(text_col).cast("string"))),
        )
        .withColumns({name: F.col(annotation_col)[name] for name in result_type.names})
        .drop(annotation_col)
    )


def flat_map(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and emit the resulting tuples in bounded batches."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``flat_map``, but call ``func`` per partition so it can keep state across batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for output_rows in batched(func(batches), _ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(df, run, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, unless the session already sets a batch size."""
    set_conf_if_missing(df.sparkSession, _SMALL_BATCH_CONF)
    return df.mapInArrow(func, schema)


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a materialized lookup table that has fixed-width columns and few rows per key.

    The table is counted and broadcast if it is within the row limit. Otherwise hot keys are salted.
    """
    max_broadcast_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_per_key(df, lookup_df, keys, how)


def join_annotations(
    df: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *,
    fixed_width: bool = False,
) -> DataFrame:
    """Left join ``annotations_df``, whose first column is the join key, and add derived columns.

    ``build_columns`` receives each row's annotation as a struct, or null if there is no match.
    Annotations can be broadcast only if they are materialized and ``fixed_width`` is set.
    Otherwise a shuffle hash join avoids sorting the texts.
    """
    key_col = unique_column_name(df, "_key")
    annotation_col = unique_column_name(df, "_entry")
    source_key_col, *value_cols = annotations_df.columns
    lookup_df = annotations_df.select(
        F.col(source_key_col).alias(key_col),
        F.struct(*value_cols).alias(annotation_col),
    )
    keyed_df = df.withColumn(key_col, key)
    if fixed_width:
        joined_df = join_lookup_table(keyed_df, lookup_df, [key_col], "left")
    else:
        joined_df = keyed_df.join(lookup_df.hint("shuffle_hash"), key_col, "left")
    return joined_df.withColumns(dict(build_columns(F.col(annotation_col)))).drop(
        key_col, annotation_col
    )


def exclude_documents(docs: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``unwanted``, a materialized single-column table of keys."""
    key_col = unique_column_name(docs, "_key")
    return join_lookup_table(
        docs.withColumn(key_col, key), unwanted.toDF(key_col), [key_col], "left_anti"
    ).drop(key_col)


def collect_dense_array(entries_df: DataFrame, size: int, dtype: type) -> np.ndarray:
    """Collect (index, value) rows with unique indices into a zero-filled array of length ``size``."""
    indices, values = entries_df.toArrow().columns
    dense_array = np.zeros(size, dtype)
    dense_array[indices.to_numpy()] = values.to_numpy()
    return dense_array
