"""Event files with changing columns: every value is kept, whatever lands first."""

import json

import pytest

from cartwheel.sources.store import TableStore
from cartwheel.streaming.growing_events import GrowingEvents, start_growing_events

# Made-up landing files of three client generations.
FILES = {
    "a": [{"event_id": "1", "event_timestamp": "t", "event_value": 3, "user_agent": "x"}, {"event_id": "2"}, "no json"],
    "b": [{"event_id": "3", "event_timestamp": "t", "event_value": 2.5, "device": "tv"}] * 2,
    "c": [{"event_id": "4", "event_timestamp": "t", "event_value": 12345678901234567, "device": 7, "flag": True, "nothing": None}],
}
WANTED = sorted([
    ("1", 3.0, "x", None, None), ("3", 2.5, None, "tv", None), ("3", 2.5, None, "tv", None), ("4", 1.2345678901234568e16, None, "7", True),
], key=repr)


def land(folder, names):
    for name in names:
        lines = [row if isinstance(row, str) else json.dumps(row) for row in FILES[name]]
        with open(f"{folder}/{name}.json", "w") as file:
            file.write("\n".join(lines) + "\n")


def run(spark, folder, store, **options):
    query = start_growing_events(spark, folder, store, **options)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


@pytest.mark.parametrize("runs", [["abc"], ["c", "b", "a"], ["b", "ac"]])
def test_any_order_keeps_every_value(spark, tmp_path, runs):
    store = TableStore(spark, f"{tmp_path}/store")
    landing = tmp_path / "landing"
    landing.mkdir()
    for names in runs:
        land(landing, names)
        run(spark, str(landing), store, max_files=1)
    run(spark, str(landing), store)
    rows = GrowingEvents(spark, store).read()
    assert sorted(map(tuple, rows.select("event_id", "event_value", "user_agent", "device", "flag").collect()), key=repr) == WANTED
    assert "nothing" not in rows.columns and rows.filter("source_file is null or ingest_date is null").count() == 0


def test_rejected_columns_leave_the_table_as_it_was(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    landing = tmp_path / "landing"
    landing.mkdir()
    land(landing, "b")
    run(spark, str(landing), store, mode="reject")
    before = GrowingEvents(spark, store).read()
    land(landing, "ac")
    with pytest.raises(Exception, match="flag"):
        run(spark, str(landing), store, mode="reject", max_files=1)
    after = GrowingEvents(spark, store).read()
    assert after.columns == before.columns and after.count() == 2
    run(spark, str(landing), store)
    assert GrowingEvents(spark, store).read().count() == 4
