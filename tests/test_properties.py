"""Property-based tests for invariants that must hold for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from keelsync.cursor import Cursor
from keelsync.layout import EVENTS
from keelsync.operators.extract import extract_batch
from keelsync.operators.split import rank_clients
from keelsync.session import create_local_dataframe, scratch_folder
from keelsync.sources.tables import KeyedTable
from tests.building import clients, event, events
from tests.comparing import collect_sorted_rows

KEYS = st.integers(-(2**63), 2**63 - 1)
CLOCK_TIMES = st.sampled_from(["09:00", "09:00:00.000001", "10:00"])
SCORES = st.sampled_from(["-0.01", "0", "50", "99999999.99"])

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(st.dictionaries(KEYS, CLOCK_TIMES, max_size=12), st.integers(2, 7))
def test_batches_of_any_size_extract_each_row_once_in_order(
    spark, times_by_key, batch_size
):
    rows = [event(key, time_of_day) for key, time_of_day in times_by_key.items()]
    source_df = events(spark, rows)
    cursor = Cursor()
    batches = []
    while batch := collect_sorted_rows(
        extract_batch(source_df, EVENTS, cursor, batch_size), "updated_ts", "event_id"
    ):
        batches.append(batch)
        cursor = Cursor(*batch[-1])
    sort_keys = sorted((row[3], row[0]) for row in rows)
    assert batches == [
        sort_keys[start : start + batch_size]
        for start in range(0, len(sort_keys), batch_size)
    ]


@property_test_settings
@given(st.dictionaries(KEYS, SCORES, max_size=60), st.integers(1, 9))
def test_ranks_are_independent_of_input_partitioning(spark, scores, num_partitions):
    ranked_df = rank_clients(clients(spark, scores).repartition(num_partitions))
    expected = sorted(scores, key=lambda key: (-float(scores[key]), key))
    assert collect_sorted_rows(ranked_df, "rn", "client_id") == list(
        enumerate(expected, start=1)
    )


@property_test_settings
@given(
    st.lists(
        st.dictionaries(st.integers(0, 5), st.none() | st.text()),
        min_size=3,
        max_size=6,
    )
)
def test_keyed_table_upsert_matches_dict_update(spark, batches):
    table = KeyedTable(scratch_folder(spark, "test"), "id", file_rows=2)
    expected = {}
    for batch in batches:
        batch_df = create_local_dataframe(spark, batch.items(), "id long, value string")
        if not table.create_if_absent(batch_df):
            table.upsert(batch_df)
        expected |= batch
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
