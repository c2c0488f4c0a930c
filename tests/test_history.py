"""Type 2 history: edge cases, laws under reordering and replay, incremental equals batch."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st

from cartwheel.operators import history as H
from cartwheel.plans import silver
from cartwheel.sources.store import TableStore
from cartwheel.streaming import history_stream

SCHEMA = ("operation string, order_id string, customer_id string, product_id string, quantity bigint, "
          "unit_price string, status string, created_at timestamp, updated_at timestamp, "
          "landing_file string, landed_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def t(n):
    return T0 + dt.timedelta(hours=n)


def change(op, oid, n, status="pending", price="1.00", file="f0"):
    return (op, oid, "c1", "p1", 1, price, status, T0, None if n is None else t(n), file, t(100))


def versions(spark, rows, truncates=False):
    df = spark.createDataFrame(rows, SCHEMA)
    out = silver.order_history(df, truncates=truncates).collect()
    return sorted((r.order_id, r[H.START], r[H.END], r.status) for r in out)


def test_out_of_order_updates(spark):
    rows = [change("UPDATE", "o", 3, "c"), change("INSERT", "o", 1, "a"), change("UPDATE", "o", 2, "b")]
    assert versions(spark, rows) == [("o", t(1), t(2), "a"), ("o", t(2), t(3), "b"), ("o", t(3), None, "c")]


def test_delete_then_reinsert(spark):
    rows = [change("INSERT", "o", 1), change("DELETE", "o", 2), change("INSERT", "o", 4)]
    assert versions(spark, rows) == [("o", t(1), t(2), "pending"), ("o", t(4), None, "pending")]


def test_late_update_before_delete(spark):
    rows = [change("INSERT", "o", 1, "a"), change("DELETE", "o", 3), change("UPDATE", "o", 2, "b")]
    assert versions(spark, rows) == [("o", t(1), t(2), "a"), ("o", t(2), t(3), "b")]


def test_delete_wins_a_tie_and_replay_changes_nothing(spark):
    rows = [change("INSERT", "o", 1), change("UPDATE", "o", 2, "x"), change("DELETE", "o", 2)]
    once = versions(spark, rows)
    assert once == [("o", t(1), t(2), "pending")]
    assert versions(spark, rows + rows) == once


def test_tie_between_updates_takes_greatest_payload(spark):
    rows = [change("INSERT", "o", 1), change("UPDATE", "o", 2, "a"), change("UPDATE", "o", 2, "b")]
    assert versions(spark, rows)[-1] == ("o", t(2), None, "b")


def test_truncate_closes_open_versions(spark):
    rows = [change("INSERT", "o", 1), ("TRUNCATE", None, None, None, None, None, None, None, t(2), "f", t(100)),
            change("INSERT", "o", 3), change("INSERT", "q", 2)]
    assert versions(spark, rows, truncates=True) == [
        ("o", t(1), t(2), "pending"), ("o", t(3), None, "pending"), ("q", t(2), None, "pending")]


def test_null_sequence_is_rejected(spark):
    rows = [change("INSERT", "o", 1), change("UPDATE", "o", None, "x")]
    assert versions(spark, rows) == [("o", t(1), None, "pending")]


def test_update_without_insert_opens_a_version(spark):
    assert versions(spark, [change("UPDATE", "o", 5, "z")]) == [("o", t(5), None, "z")]


def test_current_and_as_of_agree_with_history(spark):
    rows = [change("INSERT", "o", 1, "a"), change("UPDATE", "o", 3, "b"), change("INSERT", "q", 2),
            change("DELETE", "q", 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.order_id: r.status for r in silver.current_orders(df).collect()} == {"o": "b"}
    assert {r.order_id: r.status for r in silver.orders_as_of(df, t(2)).collect()} == {"o": "a", "q": "pending"}
    hist = silver.order_history(df)
    for instant in [t(0), t(1), t(2), t(3), t(4), t(9)]:
        a = sorted(r.order_id for r in silver.orders_as_of(df, instant).collect())
        b = sorted(r.order_id for r in H.versions_as_of(hist, instant).collect())
        assert a == b


ops = st.sampled_from(["INSERT", "UPDATE", "DELETE"])
changes = st.lists(st.tuples(ops, st.sampled_from(["o1", "o2", "o3"]), st.integers(0, 6),
                             st.sampled_from(["a", "b", None])), min_size=1, max_size=14)


@settings(max_examples=15, deadline=None)
@given(changes, st.randoms())
def test_laws_under_reordering_and_replay(spark, cs, rnd):
    rows = [change(op, oid, n, status) for op, oid, n, status in cs]
    base = versions(spark, rows)
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    assert versions(spark, shuffled) == base
    by_order = {}
    for oid, start, end, _ in base:
        by_order.setdefault(oid, []).append((start, end))
    for spans in by_order.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2


def _land(spark, rows, folder, files):
    """Write the rows as several landing files, one folder write per file, in order."""
    chunks = [rows[i::files] for i in range(files)]
    for i, chunk in enumerate(chunks):
        if chunk:
            spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/file={i:03d}")


def test_incremental_history_equals_batch_for_any_batching(spark, scratch):
    rnd = random.Random(7)
    rows = []
    for k in range(40):
        oid = f"o{k % 9}"
        rows.append(change(rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), oid, rnd.randint(0, 30),
                           rnd.choice(["a", "b", "c"])))
    rows += rows[:5]
    expected = versions(spark, rows)
    for files, per_batch in [(1, None), (6, 1), (6, 4)]:
        landing = f"{scratch}/landing-{files}-{per_batch}"
        _land(spark, rows, landing, files)
        store = TableStore(spark, f"{scratch}/store-{files}-{per_batch}")
        out = history_stream.order_history_stream(spark, f"{landing}/*", store, max_files=per_batch, buckets=4)
        got = sorted((r.order_id, r[H.START], r[H.END], r.status) for r in out.collect())
        assert got == expected
        again = history_stream.order_history_stream(spark, f"{landing}/*", store, max_files=per_batch, buckets=4)
        assert sorted((r.order_id, r[H.START], r[H.END], r.status) for r in again.collect()) == expected


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = [change("INSERT", "o", 1), change("UPDATE", "o", 2, "b"), change("INSERT", "q", 1)]
    store = TableStore(spark, f"{scratch}/store")
    batch = spark.createDataFrame(rows, SCHEMA)
    history_stream.apply_changes(spark, store, batch, 0, buckets=2)
    first = sorted(map(tuple, history_stream.read_history(spark, store).collect()))
    history_stream.apply_changes(spark, store, batch, 0, buckets=2)
    assert sorted(map(tuple, history_stream.read_history(spark, store).collect())) == first


def test_history_of_one_batch_is_read_without_a_shuffle(spark, scratch, capsys):
    store = TableStore(spark, f"{scratch}/store")
    for batch, moves in enumerate(("a", "b")):
        history_stream.apply_changes(spark, store, spark.createDataFrame(
            [change("INSERT", "o", 1), change("UPDATE", "o", 2 + batch, moves)], SCHEMA), batch)
        rows = history_stream.read_history(spark, store)
        rows.explain()
        assert ("Exchange" in capsys.readouterr().out) == (batch > 0)
        assert rows.columns == history_stream.HISTORY_COLUMNS and rows.count() == 2 + batch


def test_no_version_spans_a_truncate(spark, data_dir):
    from cartwheel.sources import tables
    changes = tables.order_changes(spark, data_dir)
    cuts = [r.updated_at for r in changes.filter("operation = 'TRUNCATE' AND updated_at IS NOT NULL")
            .select("updated_at").collect()]
    hist = silver.order_history(changes, truncates=True).collect()
    for r in hist:
        for t_cut in cuts:
            if r[H.START] < t_cut:
                assert r[H.END] is not None and r[H.END] <= t_cut


def test_history_job_keeps_the_change_log_and_partitions_by_order_date(spark, small_dir, scratch):
    from cartwheel.sources.store import list_dir
    store = TableStore(spark, f"{scratch}/store")
    hist = silver.order_history_job(spark, small_dir, store)
    log = store.read("order_change_log")
    assert log.filter("operation = 'DELETE'").count() > 0
    assert log.groupBy("order_id", "updated_at").count().filter("count > 1").count() == 0
    parts = [n for n in list_dir(spark, store.latest("order_history")) if n.startswith("order_date=")]
    assert parts and hist.count() == silver.order_history(
        spark.read.parquet(f"{small_dir}/order_changes.parquet")).count()
