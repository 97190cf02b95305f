"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from weightbook.sources.inputs import get_table_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (1 for a trusted document)
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(get_table_path(data_dir, table_name))
