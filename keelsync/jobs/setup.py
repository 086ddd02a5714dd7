"""Set up a job's tables and inspect them to verify a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelsync.jobs.sync import Destination, SyncJob
from keelsync.layout import Layout
from keelsync.operators.extract import sort_by_cursor
from keelsync.operators.quality import enforce_constraints
from keelsync.operators.stacking import union_with_label
from keelsync.session import create_local_dataframe, materialize
from keelsync.sources.staging import Materializer


def seed(
    table: Destination,
    layout: Layout,
    seeds: DataFrame,
    overwrite: Sequence[str] | None = None,
    hold: Materializer = materialize,
) -> int:
    """Upsert `seeds` by key into any destination, creating the table and its namespace if needed.

    For existing keys, the `overwrite` columns are updated (by default, all seed columns). `seeds`
    may omit the optional columns of `layout`. A constraint violation rejects all seed rows.

    `seeds` is read more than once, so it is materialized with `hold`. Pass `unheld` for a plain
    scan of immutable files. Returns the number of seed rows.
    """
    projected = hold(
        seeds.select(*(name for name in layout.columns if name in seeds.columns))
    )
    empty_df = create_local_dataframe(seeds.sparkSession, [], layout.schema)
    conformed = empty_df.unionByName(projected, allowMissingColumns=True)
    validated = enforce_constraints(conformed, layout)
    if not table.create_if_absent(conformed):
        table.upsert(projected, overwrite)
    return validated.row_count


def ensure_destination(job: SyncJob) -> bool:
    """Create an empty destination if none exists. Never modifies existing rows or the cursor."""
    return job.destination.create_if_absent(
        create_local_dataframe(job.state.spark, [], job.layout.schema)
    )


def inspect_tables(
    job: SyncJob, hold: Materializer = materialize, row_count: int | None = None
) -> DataFrame:
    """Return source and destination rows in cursor order with `side`, `row_no` and saved cursor.

    Row numbering reads the data more than once, so it is materialized with `hold`. Pass `unheld`
    if reads of both tables are snapshot-isolated, as they are for a `RepointedTable`.

    Pass an estimated combined `row_count` to avoid counting the tables. It is only used to size
    tasks, so prefer an overestimate.
    """
    dfs_by_side = {"source": job.source.read(), "destination": job.destination.read()}
    combined = hold(union_with_label(dfs_by_side, "side"))
    watermark, key = job.saved_cursor().literals(job.layout)
    return sort_by_cursor(
        combined, job.layout, group_by=("side",), row_count=row_count
    ).select(
        "side",
        "row_no",
        *combined.columns[1:],
        watermark.alias("cursor_watermark"),
        key.alias("cursor_key"),
    )
