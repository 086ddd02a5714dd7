"""Tests for jobs whose tasks fail mid-run and are retried, as happens on executor loss."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from keelsync.jobs.sync import SyncJob
from keelsync.layout import EVENTS
from keelsync.operators.split import rank_clients
from keelsync.sources.frames import FrameSource
from keelsync.sources.tables import KeyedTable
from tests.building import clients, event, events
from tests.comparing import collect_sorted_rows

ROWS = [event(key, "09:00") for key in range(200)]


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, with each task failing its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_sync_has_no_missing_or_duplicate_rows_after_task_retry(spark, folder):
    source = FrameSource.of(fail_first_task_attempt(events(spark, ROWS)))
    job = SyncJob(
        "main", source, KeyedTable(folder / "table", EVENTS.key), folder, batch_size=150
    )
    assert job.run().cursor.key == 149
    assert collect_sorted_rows(job.destination.read()) == ROWS[:150]


def test_ranks_have_no_gaps_or_duplicates_after_task_retry(spark):
    ranked_df = rank_clients(
        fail_first_task_attempt(clients(spark, dict.fromkeys(range(200), "50")))
    )
    assert collect_sorted_rows(ranked_df, "client_id", "rn") == [
        (key, key + 1) for key in range(200)
    ]
