"""Tests for the built-in corpus queries and pipeline on typical, edge-case and empty tables."""

import inspect
import re
from pathlib import Path

import pytest

import corpus_pipeline
import keelsync
from keelsync.llm import queries
from keelsync.llm.tables import read_table
from keelsync.plans.catalog import load_equivalent_sql
from keelsync.session import materialize, run_concurrently
from tests.comparing import (
    assert_matches_sql,
    query,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.test_task_failures import fail_first_task_attempt

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write corpus tables with one row per edge-case text and nulls in every column."""
    rows = list(
        zip([*range(len(EDGE_CASE_TEXTS) - 1), None], EDGE_CASE_TEXTS, strict=True)
    )
    tables = {
        "documents": [(key, text, None, None, None) for key, text in rows],
        "labels": [(None, 1, 1), (1, None, None), (5, 0, 1), (6, 1, 0), (6, 1, 0)],
        "benchmark": rows,
        "pages": [(key, None, text) for key, text in rows],
        "conversations": [(key, None, text, text) for key, text in rows],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_row_count_on_edge_case_and_empty_input(
    spark, odd_corpus, empty_corpus, name
):
    def count_result_rows(data_dir: str) -> int:
        return len(QUERIES[name](spark, data_dir).collect())

    assert run_concurrently(spark, count_result_rows, [odd_corpus, empty_corpus]) == [
        len(EDGE_CASE_TEXTS),
        0,
    ]


def test_line_dedup_matches_equivalent_sql(spark, typical_dir, odd_corpus):
    for data_dir in (typical_dir, odd_corpus):
        result_df = queries.line_dedup(spark, data_dir)
        assert_matches_sql(result_df, data_dir, load_equivalent_sql(queries.line_dedup))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, large_dir):
    sql = r"""
        CREATE MACRO letters(text) AS regexp_replace(lower(text), '[^\pL]+', '', 'g');
        SELECT DISTINCT doc_id
        FROM (SELECT doc_id, letters(text) AS text FROM documents) d
        JOIN (SELECT letters(text) AS text FROM benchmark) b ON contains(d.text, b.text)
        ORDER BY doc_id
    """
    flagged_df = queries.decontamination(spark, large_dir).filter("contaminated")
    assert collect_sorted_rows(flagged_df, "doc_id") == query(large_dir, sql)


def test_each_stage_removes_expected_documents_despite_task_failures(spark, tmp_path):
    # Synthetic documents: prose with a shared footer, then low-quality text, a near-duplicate,
    # a benchmark leak, a short text and a null.
    item = generate_prose(9_000, 40)
    footer = "\nThe same footer on every page"
    texts = {n: generate_prose(n, 600) + footer for n in range(40)}
    texts |= {n: generate_prose(n).replace(" ", "$$$ ") for n in range(40, 60)}
    texts |= {
        60: generate_prose(3, 600) + " x",
        61: f"{generate_prose(61)} {item}",
        62: "Too short.",
        63: None,
    }
    tables = {
        "documents": [(n, text, "xx", "web", None) for n, text in texts.items()],
        "labels": [(n, int(n < 40), 0) for n in range(55)],
        "benchmark": [(1, item)],
    }
    data_dir = write_corpus(spark, tmp_path, tables)
    docs_df = input_df = with_clashing_columns(
        read_table(spark, data_dir, "documents")
    ).drop("a.b")

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, fail_first_task_attempt(docs_df), data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            collect_sorted_values(
                previous_df.join(docs_df, "doc_id", "left_anti"), "doc_id"
            )
        )
    assert removed_ids == [[*range(40, 60), 62, 63], [], [60], [61]]
    expected_texts = [generate_prose(n, 600) + footer * (n == 0) for n in range(40)]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(expected_texts)]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == expected

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trips") == [
        (n, True) for n in range(40)
    ]


def test_pipeline_completes_when_first_stage_drops_all_rows(spark, odd_corpus):
    assert corpus_pipeline.run(spark, odd_corpus).collect() == []


def test_core_library_does_not_import_llm_package():
    root = Path(keelsync.__file__).parent
    core_paths = [
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    ]
    assert not [path for path in core_paths if re.search(r"\bllm\b", path.read_text())]
