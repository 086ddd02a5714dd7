"""Schemas and reader for the corpus tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Labels for a subset of documents. Each label is 0, 1 or null.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
