"""Evaluate document quality using two fixed rules and a learned decision list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common.frames import sample_ids
from keelsync.llm.common.labels import get_consistent_labels
from keelsync.llm.quality.decision_list import Rule, first_match, learn_rules
from keelsync.llm.quality.statistics import ratios, with_counts
from keelsync.session import ensure_min_partitions

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 50_000


def fit_quality_rules(
    docs_df: DataFrame, labels_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents whose `quality` in `labels_df` is 0.

    Uses at most `max_training_rows` labelled documents and collects only their statistics to the
    driver. Returns no rules unless there are both good and bad examples.
    """
    consistent_df = get_consistent_labels(labels_df, "quality")
    sample_df = F.broadcast(
        consistent_df.join(
            sample_ids(consistent_df, "doc_id", max_training_rows), "doc_id"
        )
    )
    counts_df = with_counts(
        ensure_min_partitions(docs_df.select("doc_id", "text")).join(
            sample_df, "doc_id"
        )
    )
    example_struct = F.struct(
        "label", *(ratio.alias(name) for name, ratio in ratios().items())
    )
    examples_df = (
        counts_df.where(F.col("n_words") >= MIN_WORDS)
        .groupBy("doc_id")
        .agg(F.max(example_struct).alias("example"))
    )
    train_pdf = (
        examples_df.select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return learn_rules(train_pdf[list(ratios())], ~train_pdf["label"].to_numpy(bool))


def apply_quality_rules(docs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `statistics.COUNTS` columns, plus `base_failed`, `failed_rule` and `kept`.

    `base_failed` flags texts with fewer than `MIN_WORDS` words (including null and empty texts) or
    more than `MAX_REPEAT_PERCENT` percent of their words in repeated n-grams. `failed_rule` is the
    first learned rule that rejects the text. `kept` is true if both checks pass. Each row is
    evaluated independently, with no deduplication or shuffle.
    """
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return (
        with_counts(docs_df)
        .withColumns(
            {"base_failed": base_failed, "failed_rule": first_match(rules, ratios())}
        )
        .withColumn("kept", ~F.col("base_failed") & F.isnull("failed_rule"))
    )
