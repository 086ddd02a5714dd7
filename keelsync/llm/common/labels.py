"""Helpers for binary document labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`.

    Null ids, null labels and documents with conflicting labels are dropped.
    """
    label = F.col(label_column).cast("boolean")
    return (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter(F.isnotnull("label"))
    )
