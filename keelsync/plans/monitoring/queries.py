"""Plans that query the run log (`task_attempts`) and the cursor history (`cursor_commits`)."""

from pyspark.sql import DataFrame, SparkSession

from keelsync.jobs import recovery
from keelsync.layout import EVENTS
from keelsync.models import runs
from keelsync.models.store import ModelStore
from keelsync.operators import alerts, cursor_audit, run_metrics
from keelsync.plans.workspace import Workspace
from keelsync.session import materialize, scratch_folder
from keelsync.sources.dataset import MAIN_JOB, read_table
from keelsync.sources.tables import DatedTable, SnapshotTable, days_in


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per run: status, loaded rows, retries and duration."""
    table = SnapshotTable(scratch_folder(spark, "runs"))
    return table.replace(run_metrics.summarize_runs(_read_attempts(spark, data_dir)))


def job_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily job metrics, partitioned by date so each day can be recomputed independently."""
    table = DatedTable(scratch_folder(spark, "metrics"), "run_date")
    metrics_df = materialize(
        run_metrics.compute_daily_metrics(_read_attempts(spark, data_dir))
    )
    table.replace_dates(days_in(metrics_df.select(table.date_column)), metrics_df)
    return table.read()


def alert_repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed attempts per job."""
    return alerts.find_failure_streaks(_read_attempts(spark, data_dir))


def alert_long_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose retries delayed a run by more than two hours."""
    return alerts.find_long_retries(_read_attempts(spark, data_dir))


def alert_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive successful but empty loads per job."""
    return alerts.find_empty_load_streaks(_read_attempts(spark, data_dir))


def alert_unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads with anomalous row counts relative to the job's preceding day of runs."""
    return alerts.find_volume_anomalies(_read_attempts(spark, data_dir))


def alert_missed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedule gaps where a job never ran, which leave no failed attempt to alert on."""
    return alerts.find_schedule_gaps(_read_attempts(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping runs of the same job, which violate the single-writer constraint."""
    return alerts.find_overlapping_runs(_read_attempts(spark, data_dir))


def cursor_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each committed cursor and report its direction of movement, or flag it as corrupt."""
    return cursor_audit.classify_cursor_movements(_commits(spark, data_dir))


def alert_stale_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's current cursor, flagged if corrupt, unset or over three polls old."""
    return cursor_audit.get_cursor_statuses(_commits(spark, data_dir))


def ungated_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cursor commits not preceded by a successful load and a passing quality check."""
    return cursor_audit.find_unverified_commits(
        _commits(spark, data_dir), _read_attempts(spark, data_dir)
    )


def restore_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cursor table so each job resumes from its last known good commit."""
    workspace = Workspace(spark, data_dir)
    history_dfs = workspace.table("cursor_commits"), workspace.table("task_attempts")
    skipped_commits = SnapshotTable(workspace.folder / "skipped_commits")
    return recovery.restore_cursors(*history_dfs, workspace.cursors, skipped_commits)


def row_load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination row with the first main job commit covering it and the commit lag."""
    destination_df = read_table(spark, data_dir, "dst_events")
    return cursor_audit.compute_load_lineage(
        destination_df, EVENTS, _commits(spark, data_dir), MAIN_JOB
    )


def learn_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's fixed overhead and per-row cost for batch size tuning."""
    return runs.fit_load_time(_read_attempts(spark, data_dir))


def learn_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that the first load attempt fails, for the latest 20% of each job's runs."""
    store = ModelStore(scratch_folder(spark, "failure"))
    return runs.train_failure_risk_model(_read_attempts(spark, data_dir), store)


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_attempts")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cursor_commits")
