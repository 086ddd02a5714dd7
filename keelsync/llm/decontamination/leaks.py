"""Benchmark decontamination by latent semantic retrieval.

Every corpus passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. The few candidates are then verified word by word. The search shuffles no text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common.frames import (
    Columns,
    iter_chunks,
    map_batches,
    row_key,
    unique_column_name,
    clean_text,
)
from keelsync.llm.common.terms import Tokens
from keelsync.llm.decontamination.halves import PassageProduct
from keelsync.llm.decontamination.latent import right_singular_vectors
from keelsync.llm.decontamination.matching import ItemIndex, Leak, Thresholds
from keelsync.llm.decontamination.passages import (
    PassageShape,
    TfIdf,
    fit_tf_idf,
    pack_words,
)
from keelsync.session import create_local_dataframe, materialize, ensure_min_partitions

# Each fitting task emits a partial sum as large as the basis. Use one task per core, unless the
# number of passages per task would fall outside these bounds.
_MIN_TASK_PASSAGES = 20_000
_MAX_TASK_PASSAGES = 1_000_000
# Each chunk updates the task's entire partial sum, so chunks must be large to amortise that cost.
_FIT_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakSearch:
    """Configuration for a benchmark leak search.

    TF-IDF weights and the `rank`-dimensional latent space are fitted on all passages, and all
    passages are searched. When fitting the space, duplicate texts count once, and the benchmark is
    upweighted to match the corpus so that its vocabulary is covered. The benchmark is processed in
    blocks of about `block_bytes`, each with its own latent space and passes over the corpus.
    """

    shape: PassageShape = PassageShape()
    thresholds: Thresholds = Thresholds()
    rank: int = 256
    power_iterations: int = 1
    block_bytes: int = 1 << 20


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Return one row per (document, benchmark item) match, whether verbatim or paraphrased.

    The output columns are `doc_id`, `item_id`, `cosine`, `overlap` and `answer_found` (see
    `Thresholds`). `benchmark` must have `item_id` and `text`; `answer` is optional. Case and
    punctuation are ignored. Null and empty texts on either side never match. Duplicate rows count
    once, and null ids are preserved.
    """
    leaks = _find_leaks_by_row_key(documents, benchmark, search)
    return leaks.select("row_key.doc_id", *leaks.columns[1:])


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Add `contaminated`, `n_items` and `max_overlap` columns summarising `find_leaks` matches.

    All rows are returned. If the benchmark is empty, no row is flagged as contaminated.
    """
    join_key = unique_column_name(documents, "_key")
    summary_column = unique_column_name(documents, "_found")
    summary = F.struct(F.count("*").alias("items"), F.max("overlap").alias("overlap"))
    leaks = (
        _find_leaks_by_row_key(documents, benchmark, search)
        .groupBy("row_key")
        .agg(summary)
        .toDF(join_key, summary_column)
    )
    flags = {
        "contaminated": F.isnotnull(summary_column),
        "n_items": F.zeroifnull(F.col(summary_column)["items"]),
        "max_overlap": F.zeroifnull(F.col(summary_column)["overlap"]),
    }
    joined = documents.withColumn(join_key, row_key()).join(leaks, join_key, "left")
    return joined.withColumns(flags).drop(join_key, summary_column)


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Drop the documents matched by `find_leaks` and return the remaining rows unchanged."""
    join_key = unique_column_name(documents, "_key")
    leaked_keys = (
        _find_leaks_by_row_key(documents, benchmark, search)
        .select(F.col("row_key").alias(join_key))
        .distinct()
    )
    return (
        documents.withColumn(join_key, row_key())
        .join(leaked_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _find_leaks_by_row_key(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch
) -> DataFrame:
    texts = ensure_min_partitions(documents.select(row_key(), clean_text()))
    packed_words = materialize(
        pack_words(texts.select("row_key.text_hash", "text"), search.shape)
    )
    tf_idf = fit_tf_idf(packed_words, search.shape, packed=True)
    corpus = _with_duplicate_scale(packed_words)

    answer = (
        clean_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select("item_id", clean_text(), answer).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / search.block_bytes)
    block_results = []
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        )
        block_results.append(_search_block(texts, block, corpus, tf_idf, search))
    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("row_key", "item_id")
        .agg(
            *(F.max(name).alias(name) for name in ("cosine", "overlap", "answer_found"))
        )
    )


def _with_duplicate_scale(packed_words: DataFrame) -> DataFrame:
    """Return each text's `words` with a `scale` that makes duplicates count once in a Gram matrix."""
    duplicate_counts = materialize(
        packed_words.groupBy("text_hash").count().filter(F.col("count") > 1)
    )
    scale = F.coalesce(1 / F.sqrt("count"), F.lit(1.0))
    return packed_words.join(duplicate_counts, "text_hash", "left").select(
        "words", scale.alias("scale")
    )


def _search_block(
    texts: DataFrame,
    block: DataFrame,
    corpus: DataFrame,
    tf_idf: TfIdf,
    search: LeakSearch,
) -> DataFrame:
    items = block.toArrow().sort_by("text").to_pydict()
    basis = _latent_basis(corpus, Tokens(items["text"]), tf_idf, search)
    index = ItemIndex(items["text"], items["answer"], tf_idf, basis, search.thresholds)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index, items["item_id"])
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_chunks(batches):
            index, item_ids = broadcast_index.value
            if leaks := index.leaks(Tokens(batch["text"])):
                columns = Leak(*map(list, zip(*leaks, strict=True)))
                yield columns._asdict() | {
                    "row_key": batch["row_key"].take(columns.text),
                    "item_id": [item_ids[item] for item in columns.item],
                }

    dtypes = dict(texts.dtypes + block.dtypes)
    schema = (
        f"row_key {dtypes['row_key']}, item_id {dtypes['item_id']}, "
        "cosine double, overlap double, answer_found boolean"
    )
    leaks = materialize(map_batches(texts, scan_partition, schema))
    broadcast_index.destroy()
    return leaks


def _latent_basis(
    corpus: DataFrame, item_tokens: Tokens, tf_idf: TfIdf, search: LeakSearch
) -> np.ndarray:
    """Fit the latent basis on the corpus and one block of benchmark items.

    The passage matrix is larger than the texts, so each pass rebuilds it from the packed words.
    """
    num_item_passages = len(search.shape.cut(item_tokens).owners)
    item_scale = math.sqrt(max(tf_idf.passages / max(num_item_passages, 1), 1.0))
    item_rows = [
        (words, item_scale) for words in search.shape.pack(item_tokens).to_pylist()
    ]
    texts = corpus.union(
        create_local_dataframe(corpus.sparkSession, item_rows, corpus.schema).coalesce(
            1
        )
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch], basis: np.ndarray
    ) -> np.ndarray:
        product = PassageProduct(tf_idf, basis)
        for batch in iter_chunks(batches, "words", _FIT_CHUNK_BYTES):
            passages = tf_idf.shape.cut_packed(batch["words"])
            product.add(passages, batch["scale"].to_numpy()[passages.owners])
        return product.finish()

    num_passages = tf_idf.passages + num_item_passages
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, 1 + num_passages // _MIN_TASK_PASSAGES),
        1 + num_passages // _MAX_TASK_PASSAGES,
    )
    return right_singular_vectors(
        texts.coalesce(num_tasks),
        len(tf_idf.idf),
        search.rank,
        search.power_iterations,
        product=multiply_partition,
    )
