"""Job metadata storage: cursor commits and task attempts.

Each record is one small JSON file, so writes need no Spark job and jobs never write to the same
file. Both tables are read with the schemas that the monitoring operators expect.
"""

import json
import secrets
import time
from bisect import bisect
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelsync.cursor import Cursor
from keelsync.errors import CursorDecodeError
from keelsync.layout import Layout
from keelsync.session import create_local_dataframe
from keelsync.sources.dataset import SCHEMAS
from keelsync.sources.folders import Folder
from keelsync.sources.tables import SnapshotTable


class CursorStore:
    """A cursor table, shared by any number of jobs, that keeps each job's full commit history.

    A job with no commits begins at its row in `starts`, if there is one. That table has
    `job_name`, `last_watermark` and `last_key`, and can initialize many jobs in one write.
    """

    def __init__(self, state_folder: Folder):
        self.folder = state_folder / "cursors"
        self.starts = SnapshotTable(state_folder / "starting_cursors")

    def load(self, job_name: str, layout: Layout) -> Cursor:
        """Return the job's last committed cursor, or else its initial one. Raise if corrupt."""
        commit_folder = self.folder.for_job(job_name)
        if not (commit_number := _find_last_commit_number(commit_folder)):
            return self._start_of(job_name, layout)
        latest_file = _commit_file(commit_number)
        try:
            cursor_json = json.loads(commit_folder.read_text(latest_file))[
                "cursor_json"
            ]
        except (KeyError, TypeError, ValueError) as error:
            raise CursorDecodeError(
                f"cannot read {commit_folder.path}/{latest_file}"
            ) from error
        return Cursor.from_json(cursor_json, layout)

    def save(
        self, job_name: str, cursor: Cursor, run_ts: datetime | None = None
    ) -> None:
        """Commit a cursor. A commit without a `run_ts` is treated as a manual edit."""
        commit_folder = self.folder.for_job(job_name)
        commit = {
            "commit_id": _new_id(),
            "job_name": job_name,
            "run_ts": run_ts,
            "saved_ts": _utc_now(),
            "cursor_json": cursor.to_json(),
        }
        text = json.dumps(commit, default=datetime.isoformat)
        commit_folder.create_text(
            _commit_file(_find_last_commit_number(commit_folder) + 1), text
        )

    def history(self) -> DataFrame:
        return _read(self.folder, SCHEMAS["cursor_commits"])

    def _start_of(self, job_name: str, layout: Layout) -> Cursor:
        if not self.starts.exists():
            return Cursor()
        row = self.starts.read().filter(F.col("job_name") == job_name).first()
        return Cursor.of(row.last_watermark, row.last_key, layout) if row else Cursor()


class RunLog:
    """A table with one row per task attempt."""

    def __init__(self, state_folder: Folder):
        self.folder = state_folder / "run_log"
        self.begin()

    def begin(self, run_ts: datetime | None = None, try_number: int = 1) -> None:
        """Start a run at `run_ts` (default: now). Subsequent attempts are logged under it."""
        self._run = {"run_ts": run_ts or _utc_now(), "try_number": try_number}

    @contextmanager
    def attempt(self, job_name: str, task_name: str) -> Iterator[dict[str, Any]]:
        """Log a task's timing and outcome. The task may add fields to the yielded record."""
        record = self._run | {
            "attempt_id": _new_id(),
            "job_name": job_name,
            "task_name": task_name,
            "started_ts": _utc_now(),
        }
        try:
            yield record
            record["outcome"] = "success"
        except Exception as error:
            record |= {"outcome": "failed", "error_text": str(error)}
            raise
        finally:
            text = json.dumps(
                record | {"ended_ts": _utc_now()}, default=datetime.isoformat
            )
            self.folder.for_job(job_name).create_text(
                f"{record['attempt_id']}.json", text
            )

    def history(self) -> DataFrame:
        """Return all attempts. Streaming loads also count rows skipped as behind the cursor."""
        return _read(self.folder, SCHEMAS["task_attempts"] + ", skipped_rows bigint")


def _commit_file(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _find_last_commit_number(folder: Folder) -> int:
    """Find the last commit by exponential search. Numbers have no gaps, so no listing is needed."""
    if not folder.has(_commit_file(1)):
        # Either there are no commits or the oldest were deleted, so fall back to a listing.
        return int((folder.last_match("*.json") or "0").removesuffix(".json"))
    upper_bound = 2
    while folder.has(_commit_file(upper_bound)):
        upper_bound *= 2
    numbers = range(1, upper_bound)
    return bisect(
        numbers, False, upper_bound // 2, key=lambda n: not folder.has(_commit_file(n))
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _new_id() -> int:
    """Return a time-ordered ID, unique without coordination: epoch micros plus 10 random bits."""
    return time.time_ns() // 1_000 << 10 | secrets.randbits(10)


def _read(folder: Folder, schema: str) -> DataFrame:
    if folder.last_match("job-*") is None:
        return create_local_dataframe(folder.spark, [], schema)
    return folder.spark.read.schema(schema).json(folder.path, recursiveFileLookup=True)
