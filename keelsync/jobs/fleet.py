"""Run multiple sync jobs concurrently."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from keelsync.errors import DataError
from keelsync.jobs.sync import RunReport, SyncJob
from keelsync.session import run_concurrently

log = logging.getLogger(__name__)


@dataclass
class JobOutcome:
    """A job's completed runs and the error that stopped it, if any."""

    job: SyncJob
    runs: list[RunReport] = field(default_factory=list)
    error: Exception | None = None

    @property
    def loaded_rows(self) -> int:
        return sum(run.loaded_rows for run in self.runs)

    @property
    def status(self) -> str:
        """'loaded' on success, 'refused' on a `DataError`, or 'failed' on any other error."""
        if self.error is None:
            return "loaded"
        return "refused" if isinstance(self.error, DataError) else "failed"


def run_jobs(
    jobs: Sequence[SyncJob],
    until_caught_up: bool = False,
    run_ts: datetime | None = None,
    try_number: int = 1,
) -> list[JobOutcome]:
    """Run the jobs concurrently. A failed job is reported and does not stop the others."""
    if len({job.name for job in jobs}) < len(jobs):
        raise ValueError("jobs that run together must have different names")

    def run_job(job: SyncJob) -> JobOutcome:
        outcome = JobOutcome(job)
        try:
            runs = (
                job.run_until_caught_up()
                if until_caught_up
                else [job.run(run_ts, try_number)]
            )
            for report in runs:
                outcome.runs.append(report)
        except Exception as error:
            log.error("%s stopped: %s", job.name, error)
            outcome.error = error
        return outcome

    return run_concurrently(jobs[0].state.spark, run_job, jobs) if jobs else []
