"""Helpers for running vectorised Arrow code on text columns of DataFrames with arbitrary schemas."""

import os
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import keelsync

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Vectorised code allocates many temporaries per character. This size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 19
_HASH_RANGE = 1 << 52


def clean_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def row_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(clean_text()).alias("text_hash")).alias(
        "row_key"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_columns: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to the input columns as an Arrow UDF.

    Only the input columns are sent to Python workers. The first one determines chunk boundaries.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[chunk] for array in arrays))
            for chunk in chunk_slices(arrays[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    _add_library_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    result_column = unique_column_name(df, "_computed")
    return (
        df.withColumn(result_column, udf(*input_columns))
        .withColumns({name: F.col(result_column)[name] for name in return_type.names})
        .drop(result_column)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which may yield any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Stream each group through `func` in batches, without loading a whole group into memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(func(batches), arrow_schema)

    _add_library_to_worker_path(df.sparkSession)
    return df.groupBy(group_key).applyInArrow(process_group, schema)


def chunk_slices(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `size` bytes each, without splitting any text."""
    if pa.types.is_nested(texts.type):
        return iter([slice(None)])
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch[column], size)
    )


def sample_ids(df: DataFrame, id_column: str, max_ids: int) -> DataFrame:
    """Return a deterministic sample of at most `max_ids` distinct ids for model fitting."""
    id_hash = F.pmod(F.xxhash64(id_column), F.lit(_HASH_RANGE))
    fraction = min(1.0, 1.5 * max_ids / max(df.count(), 1))
    candidates = df.select(id_column).where(
        F.isnotnull(id_column) & (id_hash < fraction * _HASH_RANGE)
    )
    return candidates.distinct().orderBy(id_hash, id_column).limit(max_ids)


def get_sampled_texts(
    df: DataFrame, sampled_ids: DataFrame, text_column: str
) -> DataFrame:
    """Return one text per id in a bounded sample, without shuffling the unsampled texts."""
    (id_column,) = sampled_ids.columns
    texts = df.select(id_column, clean_text(text_column))
    sample = texts.join(F.broadcast(sampled_ids), id_column, "left_semi")
    return sample.groupBy(id_column).agg(F.max(text_column).alias(text_column))


def weighted_sample(
    df: DataFrame, id_column: str, text_column: str, total_weight: int
) -> DataFrame:
    """Return sampled texts plus an empty text, with `copies` summing to nearly `total_weight`."""
    ids = sample_ids(df, id_column, total_weight - 1)
    empty_text = df.sparkSession.range(0, 1, numPartitions=1).select(F.lit(""))
    texts = (
        get_sampled_texts(df, ids, text_column).select(text_column).union(empty_text)
    )
    return texts.withColumn("copies", F.lit(total_weight // (ids.count() + 1)))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's local path to the workers' PYTHONPATH, in case it is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(keelsync.__file__).resolve().parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
