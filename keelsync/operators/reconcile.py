"""Source-to-destination reconciliation, from cheap row counts to row-level diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keelsync.cursor import Cursor
from keelsync.functions.clock import date_of
from keelsync.functions.hashing import is_sampled, set_checksum, text_digest
from keelsync.functions.predicates import is_after, is_true
from keelsync.layout import Layout
from keelsync.operators.conform import project
from keelsync.operators.merge import differs, exists, new, old, join_old_and_new
from keelsync.operators.ordering import with_window_measures, previous
from keelsync.operators.stacking import count_rows_per_table

RANGE_WIDTH = 128
SAMPLE_STATUSES = ("missing", "changed", "equal")


def hash_text_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the declared columns and hash string content columns to reduce join shuffle size."""
    string_columns = [
        name for name in layout.content_columns if layout.type_of(name) == StringType()
    ]
    return project(df, layout).withColumns(
        {name: text_digest(name) for name in string_columns}
    )


def daily_counts(
    source: DataFrame,
    destination: DataFrame,
    layout: Layout,
    cursor: Cursor,
    event_time_col: str,
) -> DataFrame:
    """Compare row counts per date and report any difference not explained by pending inserts."""
    key = layout.key
    pending_inserts = source.filter(is_after(cursor, layout)).join(
        destination.select(key), key, "left_anti"
    )
    tables = {
        "source_rows": source,
        "destination_rows": destination,
        "pending_inserts": pending_inserts,
    }
    return count_rows_per_table(
        tables, date_of(event_time_col).alias("event_date")
    ).withColumn(
        "unexplained_rows", F.expr("source_rows - destination_rows - pending_inserts")
    )


def diff_rows(
    source: DataFrame, destination: DataFrame, layout: Layout, cursor: Cursor
) -> DataFrame:
    """Return every key that is 'missing', 'extra' or 'changed' in the destination.

    Each content column gets a `<name>_differs` flag, null unless both sides have the key.
    `will_heal` is true if the key is in the backlog, meaning the regular sync will load it.
    """
    key, watermark = layout.key, layout.watermark
    hashed_source = hash_text_columns(source, layout).withColumn(
        "_is_pending", is_after(cursor, layout)
    )
    is_matched = exists(old) & exists(new)
    return (
        join_old_and_new(hash_text_columns(destination, layout), hashed_source, key)
        .select(
            F.coalesce(new(key), old(key)).alias(key),
            _diff_status(layout).alias("difference"),
            new(watermark).alias(f"source_{watermark}"),
            old(watermark).alias(f"destination_{watermark}"),
            *(
                F.when(is_matched, differs([name])).alias(f"{name}_differs")
                for name in layout.content_columns
            ),
            is_true(new("_is_pending")).alias("will_heal"),
        )
        .filter(F.col("difference") != "equal")
    )


def range_start(key: str, width: int) -> Column:
    """Round an integer key down to a multiple of `width`."""
    return F.col(key) - F.pmod(key, F.lit(width))


def compare_key_range_checksums(
    source: DataFrame, destination: DataFrame, layout: Layout, width: int = RANGE_WIDTH
) -> DataFrame:
    """Compare row counts, key checksums and value checksums for each range of `width` keys.

    Each side is aggregated map-side, so only the checksums are shuffled.
    """

    def compute_checksums(df: DataFrame) -> DataFrame:
        ranges = project(df, layout).groupBy(
            range_start(layout.key, width).alias("range_start")
        )
        return ranges.agg(
            F.count("*").alias("rows"),
            set_checksum([layout.key]).alias("keys"),
            set_checksum(layout.columns).alias("values"),
        )

    return join_old_and_new(
        compute_checksums(destination), compute_checksums(source), "range_start"
    ).select(
        F.coalesce(new("range_start"), old("range_start")).alias("range_start"),
        F.zeroifnull(new("rows")).alias("source_rows"),
        F.zeroifnull(old("rows")).alias("destination_rows"),
        (~differs(["rows", "keys"])).alias("keys_match"),
        (~differs(["rows", "keys", "values"])).alias("rows_match"),
    )


def find_key_gaps(source: DataFrame, destination: DataFrame, key: str) -> DataFrame:
    """Find gaps in the destination's key sequence and count the source rows in each.

    Keys from both sides are sorted together and tagged with the preceding destination key. This
    avoids a range join and makes the cost of a gap independent of how many IDs it spans.
    """
    keys = destination.select(key, F.lit(False).alias("in_source")).union(
        source.select(key, F.lit(True))
    )
    destination_key = F.when(~F.col("in_source"), F.col(key))
    lower_bound = F.col("below")
    # Keep source keys inside a gap and the destination key that ends each gap.
    is_in_or_ends_gap = F.when(
        F.col(key) > lower_bound, F.col("in_source") | (F.col(key) - 1 > lower_bound)
    )
    return (
        with_window_measures(keys, [key, "in_source"], below=previous(destination_key))
        .filter(is_in_or_ends_gap)
        .groupBy("below")
        .agg(
            F.max(destination_key).alias("above"),
            F.count_if("in_source").alias("source_rows"),
        )
        .filter(F.isnotnull("above"))
        .select(
            (lower_bound + 1).alias("gap_start"),
            (F.col("above") - 1).alias("gap_end"),
            "source_rows",
        )
    )


def classify_source_keys(
    source: DataFrame, destination: DataFrame, layout: Layout
) -> DataFrame:
    """Return each source key with its destination `status`: 'missing', 'changed' or 'equal'."""
    key = layout.key
    joined = join_old_and_new(
        hash_text_columns(destination, layout),
        hash_text_columns(source, layout),
        key,
        "right",
    )
    return joined.select(new(key).alias(key), _diff_status(layout).alias("status"))


def classify_sampled_keys(
    source: DataFrame, destination: DataFrame, layout: Layout, fraction: float = 0.05
) -> DataFrame:
    """Run `classify_source_keys` on a deterministic key sample, taken before the join."""
    in_sample = is_sampled(layout.key, fraction, seed="reconciliation")
    source, destination = (
        project(df, layout).filter(in_sample) for df in (source, destination)
    )
    return classify_source_keys(source, destination, layout)


def compute_status_distribution(statuses: DataFrame) -> DataFrame:
    """Return each status's row count and fraction of the sample, including zero counts."""
    counts = statuses.agg(
        F.count("*").alias("sample_rows"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in SAMPLE_STATUSES
        ),
    )
    return counts.unpivot(
        "sample_rows", SAMPLE_STATUSES, "status", "status_rows"
    ).select(
        "status",
        "sample_rows",
        "status_rows",
        F.try_divide("status_rows", "sample_rows").alias("estimated_share"),
    )


def _diff_status(layout: Layout) -> Column:
    return (
        F.when(~exists(old), "missing")
        .when(~exists(new), "extra")
        .when(differs(layout.value_columns), "changed")
        .otherwise("equal")
    )
