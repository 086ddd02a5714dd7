"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Null, empty and duplicate rows are handled by the underlying
operators, and an empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.llm.common.frames import clean_text
from keelsync.llm.decontamination.leaks import drop_leaks
from keelsync.llm.dedup.lines import drop_repeated_lines
from keelsync.llm.dedup.simhash import drop_near_duplicates
from keelsync.llm.quality.rules import fit_quality_rules, apply_quality_rules
from keelsync.llm.queries import BYTE_VOCABULARY
from keelsync.llm.tables import read_table
from keelsync.llm.tokens.byte_bpe import ByteBpe, encode_texts
from keelsync.llm.tokens.words import resolve_vocabulary_file
from keelsync.session import materialize, ensure_min_partitions


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty documents."""
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return _unpack_rows(
        apply_quality_rules(ensure_min_partitions(_pack_rows(docs)), rules).filter(
            "kept"
        )
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents and recompute `n_chars`."""
    deduped_df = drop_repeated_lines(_pack_rows(docs))
    return _unpack_rows(deduped_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and flag whether decoding restores its text."""
    vocabulary = ByteBpe.load(resolve_vocabulary_file(BYTE_VOCABULARY))
    encoded_df = encode_texts(ensure_min_partitions(docs), vocabulary, decode=True)
    round_trips = (F.col("decoded") == clean_text().cast("binary")).alias("round_trips")
    return encoded_df.select("doc_id", "n_tokens", "token_ids", round_trips)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediates as Parquet in shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the other columns in a struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
