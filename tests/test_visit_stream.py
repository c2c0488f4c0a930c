"""Visits: any batching, order of arrival and restart gives what one pass over all records gives."""

import datetime as dt
import json
import random

import pytest

from cartwheel.sources import deltas
from cartwheel.sources.store import TableStore
from cartwheel.plans import reference_sql
from cartwheel.streaming import visit_stream
from cartwheel.streaming.ingest import STREAM_RECORD_SCHEMA
from tests.conftest import assert_same_rows, duck

T0 = dt.datetime(2024, 5, 1, 9)


def record(user, minutes, action, number):
    payload = json.dumps({"user_id": user, "action": action, "properties": {}, "ts": 0})
    return ("k", f"{number:05d}", T0 + dt.timedelta(minutes=minutes), bytearray(payload.encode()), "s0")


def made_up_records():
    rng = random.Random(11)
    times = [0, 29.99, 59.98, 90, 120.5, 150.49, 200, 230]  # gaps just under, at and over half an hour
    rows = [record(user, t, rng.choice(["view", "add_to_cart", "checkout"]), k)
            for k, (user, t) in enumerate((u, t) for u in ("a", "b", "A") for t in times)]
    return rows + rows[:3]


def run(spark, folders, store, max_files=1):
    query = visit_stream.visit_stream(spark, *folders, store, max_files)
    query.awaitTermination()
    assert query.exception() is None
    return sorted(map(tuple, visit_stream.visits_table(store).read().collect()))


def expected(stream, app):
    by_user, visits = {}, []
    for rows, in_app in ((stream, False), (app, True)):
        for row in rows:
            payload = json.loads(bytes(row[3]))
            by_user.setdefault(payload["user_id"], []).append((row[2], payload["action"], in_app))
    for user, seen in by_user.items():
        seen.sort()
        for at, action, in_app in seen:
            if not visits or visits[-1][0] != user or at - visits[-1][2] >= dt.timedelta(minutes=30):
                visits.append([user, at, at, 0, 0, 0, False])
            now = visits[-1]
            now[2], now[3] = at, now[3] + 1
            now[4] += action == "add_to_cart"
            now[5] += action == "checkout"
            now[6] |= in_app
    return sorted(map(tuple, visits))


@pytest.mark.parametrize("seed, fold_after", [(1, 50), (2, 2)])
def test_late_records_extend_and_join_visits(spark, scratch, monkeypatch, seed, fold_after):
    monkeypatch.setattr(visit_stream, "visits_table", lambda store: deltas.DeltaTable(
        store, "visits", visit_stream.VISITS_SCHEMA, visit_stream.merge_visits, fold_after=fold_after))
    rows = made_up_records()
    random.Random(seed).shuffle(rows)
    stream, app = rows[:18], rows[18:]
    folders, store = [f"{scratch}/stream", f"{scratch}/app"], TableStore(spark, f"{scratch}/store")

    def land(parts, first):
        for folder, records in zip(folders, parts):
            for k in range(first, len(records), 6):
                spark.createDataFrame(records[k : k + 6], STREAM_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    land((stream[:12], app[:6]), 0)
    assert run(spark, folders, store) == expected(stream[:12], app[:6])
    land((stream, app), 12)  # a later run goes on where the first one stopped
    land(([], app[:12]), 6)
    assert run(spark, folders, store) == expected(stream, app)
    assert run(spark, folders, store) == expected(stream, app)


def test_visits_equal_reference_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_same_rows(visit_stream.stream_visits_job(spark, folder), duck(folder), reference_sql.load_sql("stream_visits"))
