import json
import runpy
from pathlib import Path

import pytest

from keelsync.cli import main
from keelsync.config import ConfigError, JobFile
from keelsync.layout import EVENTS
from keelsync.sources.tables import KeyedTable, SnapshotTable, WatermarkDatedTable
from tests.building import FIVE_EVENTS, clients, event, events
from tests.comparing import collect_sorted_rows, collect_sorted_values

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "jobs.toml"
JOBS_TOML = """
state = "${ROOT}/state"

[jobs.main]
source = { path = "${ROOT}/source" }
destination = { path = "${ROOT}/main" }
batch_size = 3

[jobs.archive]
source = { path = "${ROOT}/source" }
destination = { path = "${ROOT}/archive", date_column = "day" }
batch_size = "all"
"""


@pytest.fixture
def job_file(spark, tmp_path, monkeypatch) -> Path:
    monkeypatch.setenv("ROOT", str(tmp_path))
    events(spark, FIVE_EVENTS).write.parquet(str(tmp_path / "source"))
    path = tmp_path / "jobs.toml"
    path.write_text(JOBS_TOML)
    return path


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args]), capsys.readouterr().out.strip()

    return run_command


def test_sync_inspect_and_rewind_job(spark, tmp_path, run, job_file):
    assert run("sync", job_file, "main") == (0, "main: loaded, 3 rows committed")
    assert json.loads(run("cursor", job_file, "main")[1])["last_key"] == 3
    assert run("check", job_file, "main") == (0, "main: 3 rows passed")
    assert "committed" in run("runs", job_file, "main")[1]
    run("reconcile", job_file, "main", "--output", tmp_path / "differences")
    diff_df = spark.read.parquet(str(tmp_path / "differences"))
    assert collect_sorted_rows(diff_df, "event_id", "will_heal") == [
        (4, True),
        (5, True),
    ]

    run(
        "cursor", job_file, "main", "--set", '{"last_watermark": "2026-01-01 09:05:00"}'
    )
    assert run("sync", job_file, "--until-caught-up")[1].splitlines() == [
        "main: loaded, 4 rows committed",
        "archive: loaded, 5 rows committed",
    ]


def test_invalid_data_or_config_returns_nonzero_exit_code(
    spark, tmp_path, run, job_file
):
    events(spark, [event(1, "09:00")]).write.mode("append").parquet(
        str(tmp_path / "source")
    )
    assert run("sync", job_file, "main") == (1, "main: refused, 0 rows committed")
    assert run("sync", job_file, "unknown")[0] == 1
    assert run("sync", tmp_path / "missing.toml")[0] == 1
    assert run("backfill", job_file, "main")[0] == 1
    assert run("cursor", job_file, "main", "--set", "yesterday")[0] == 1


def test_repair_and_mirror_destination_with_duplicate_keys(
    spark, tmp_path, folder, run, job_file
):
    table = KeyedTable(folder / "main", EVENTS.key)
    table.replace(events(spark, [event(9, "08:00"), event(9, "08:30")]))
    assert run("check", job_file, "main")[0] == 1
    assert run("repair", job_file, "main", tmp_path / "quarantine")[0] == 0
    assert run("mirror", job_file, "main")[0] == 0
    assert run("check", job_file, "main") == (0, "main: 6 rows passed")
    assert collect_sorted_rows(table.read().filter("is_deleted"), *EVENTS.columns) == [
        event(9, "08:30")
    ]

    unused_paths = run("compact", job_file, "main")[1].splitlines()
    assert len(unused_paths) == 2 and all(Path(path).exists() for path in unused_paths)
    assert run("mirror", job_file, "archive")[0] == 1


def test_setup_sync_and_readback(spark, tmp_path, run, job_file):
    job_file.write_text(
        JOBS_TOML.replace('/main" }', '/main", table = "reporting.events" }')
    )
    assert run("setup", job_file, "main") == (0, "main: the destination was created")
    run("sync", job_file, "main")
    assert run("setup", job_file, "main") == (0, "main: the destination exists")
    run("readback", job_file, "main", "--output", tmp_path / "listing")
    readback_df = spark.read.parquet(str(tmp_path / "listing"))
    assert collect_sorted_rows(
        readback_df, "side", "row_no", "event_id", "cursor_key"
    ) == [
        *(("destination", key, key, 3) for key in range(1, 4)),
        *(("source", key, key, 3) for key in range(1, 6)),
    ]


def test_sync_after_backfill_loads_no_rows(run, job_file):
    assert run("backfill", job_file, "archive") == (0, "archive: 1 dates are stored")
    assert run("sync", job_file, "archive") == (0, "archive: loaded, 0 rows committed")


def test_stream_drain_advances_job_cursor(tmp_path, run, job_file):
    assert run("stream", job_file, "main", tmp_path / "source", "--drain")[0] == 0
    assert json.loads(run("cursor", job_file, "main")[1])["last_key"] == 5


def test_ingest_loads_export_and_quarantines_malformed_lines(tmp_path, folder, run):
    line = json.dumps(
        dict(zip(EVENTS.columns, FIVE_EVENTS[0], strict=True)), default=str
    )
    (tmp_path / "export.jsonl").write_text(f"{line}\nnot json\n")
    assert (
        run("ingest", tmp_path / "export.jsonl", tmp_path / "table", tmp_path / "rest")[
            0
        ]
        == 0
    )
    assert collect_sorted_rows(KeyedTable(folder / "table", EVENTS.key).read()) == [
        (*FIVE_EVENTS[0], 1)
    ]
    assert collect_sorted_values(
        SnapshotTable(folder / "rest").read(), "line_text"
    ) == ["not json"]


def test_plan_runs_by_name(run, typical_dir):
    exit_code, output = run("plan", "quality_gate", typical_dir)
    assert exit_code == 0 and "replica_events" in output


@pytest.mark.usefixtures("spark")
def test_quickstart_runs(capsys):
    runpy.run_path(
        str(EXAMPLE_CONFIG_PATH.with_name("quickstart.py")), run_name="__main__"
    )
    assert "shipped" in capsys.readouterr().out


def test_example_config_defines_expected_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("DATA_ROOT", str(tmp_path))
    # Dummy credentials.
    for name in (
        "SOURCE_USER",
        "SOURCE_PASSWORD",
        "WAREHOUSE_USER",
        "WAREHOUSE_PASSWORD",
    ):
        monkeypatch.setenv(name, "made up")
    config = JobFile(spark, str(EXAMPLE_CONFIG_PATH))
    db_to_db, archive, invoices, lake, reporting = map(config.job, config.job_names)
    assert (db_to_db.layout, db_to_db.batch_size) == (EVENTS, 10_000)
    assert db_to_db.source.database.properties["password"] == "made up"
    assert (
        isinstance(archive.destination, WatermarkDatedTable)
        and archive.batch_size is None
    )
    assert invoices.layout.required_columns == ["number", "total", "changed"]
    assert lake.destination.table_format == "iceberg"
    assert reporting.destination.name == "reporting.events"


@pytest.mark.parametrize(
    ("good", "bad", "message"),
    [
        ("batch_size = 3", "batchsize = 3", "unknown settings"),
        ('destination = { path = "${ROOT}/main" }', "", "lacks the settings"),
        ("${ROOT}/main", "${NEVER_SET}/main", "NEVER_SET"),
    ],
)
def test_invalid_job_file_raises_descriptive_error(spark, job_file, good, bad, message):
    job_file.write_text(JOBS_TOML.replace(good, bad))
    with pytest.raises(ConfigError, match=message):
        JobFile(spark, str(job_file)).job("main")
