"""A sync and a split on a few made-up rows. Run it with `python examples/quickstart.py`."""

from datetime import datetime
from decimal import Decimal

from keelsync.jobs.loads import seed_table
from keelsync.jobs.sync import SyncJob
from keelsync.layout import CLIENTS, EVENTS
from keelsync.operators.split import build_split_report
from keelsync.session import build_session, create_local_dataframe, scratch_folder
from keelsync.sources.frames import FrameSource
from keelsync.sources.tables import KeyedTable


def main() -> None:
    spark = build_session()
    folder = scratch_folder(spark, "quickstart")
    source, destination = (
        KeyedTable(folder / name, EVENTS.key) for name in ("source", "copy")
    )
    job = SyncJob(
        "demo", FrameSource(source.read), destination, folder / "state", batch_size=2
    )

    # Three events share a watermark, so the first batch boundary falls between tied rows.
    morning = datetime(2026, 5, 4, 9)
    noon = datetime(2026, 5, 4, 12)
    placed_events = [(key, morning, "placed", morning) for key in (1, 2, 3)]
    seed_table(
        source, EVENTS, create_local_dataframe(spark, placed_events, EVENTS.schema)
    )
    for run in job.run_until_caught_up():
        print(f"loaded {run.loaded_rows} rows through {run.cursor.to_json()}")

    # An updated event has a later watermark, so the next run upserts it.
    seed_table(
        source,
        EVENTS,
        create_local_dataframe(spark, [(2, morning, "shipped", noon)], EVENTS.schema),
    )
    job.run()
    destination.read().orderBy(EVENTS.key).show()

    clients = [(key, Decimal(100 - 7 * key), "UTC") for key in range(1, 9)]
    build_split_report(create_local_dataframe(spark, clients, CLIENTS.schema)).show()


if __name__ == "__main__":
    main()
