"""Change feeds, merges and point-in-time lookups, checked by their laws and brute force."""

import datetime as dt
import random

from cartwheel.operators.changes import apply_change_feed, change_feed, point_in_time_join
from cartwheel.plans import masters, silver

CRM = ("customer_id string, email string, phone string, ssn string, date_of_birth string, country string, "
       "signup_date string, age string, lifetime_value string, export_file string, exported_at timestamp")
W = dt.datetime(2024, 1, 1, 2)


def export(cid, week, country="FR", ltv="1.0"):
    # Made-up customer records for the test.
    return (cid, f"{cid}@example.com", "2015550123", "000-00-0000", "1990-01-01", country, "2024-01-01",
            "30", ltv, f"export-{week:02d}.csv", W + dt.timedelta(weeks=week))


ROWS = [export("C1", 0), export("C1", 3, "DE"), export("C2", 1), export("C2", 1), export("C3", 5, None),
        export("c1", 2), export("C1 ", 4), (None, "x@example.com", None, None, None, None, None, None, None,
                                            "export-02.csv", W + dt.timedelta(weeks=2))]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_and_replay_independent(spark):
    df = spark.createDataFrame(ROWS, CRM)
    once = as_set(masters.customer_master(df))
    assert {r[0] for r in once} == {"C1", "C2", "C3", "c1", "C1 "}
    weeks = sorted({r[-2] for r in ROWS})
    order = weeks[:]
    random.Random(3).shuffle(order)
    master = None
    for w in order + order[:2]:
        batch = masters.export_rows(df.filter(df.export_file == w))
        master = masters.merge_exports(master, batch).cache()
    assert as_set(master.select(*masters.MASTER_COLUMNS)) == as_set(masters.customer_master(df).select(*masters.MASTER_COLUMNS))
    assert dict((r[0], r[5]) for r in once)["C1"] == "DE"


def test_customer_change_feed_laws(spark):
    df = spark.createDataFrame(ROWS, CRM)
    t1, t2 = W + dt.timedelta(weeks=2), W + dt.timedelta(weeks=6)
    before, after = masters.customer_master(df, t1), masters.customer_master(df, t2)
    feed = masters.customer_change_feed(df, t1, t2)
    kinds = sorted((r.customer_id, r.change_type) for r in feed.collect())
    assert ("C1", "update_preimage") in kinds and ("C1", "update_postimage") in kinds
    assert ("C3", "insert") in kinds and all(c != "C2" for c, _ in kinds)
    fields = silver.CUSTOMER_FIELDS
    applied = apply_change_feed(before.select(*fields), feed, "customer_id", fields)
    assert as_set(applied) == as_set(after.select(*fields))
    assert masters.customer_change_feed(df, t1, t1).count() == 0


def test_change_feed_deletes(spark):
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    b = spark.createDataFrame([("k2", 3), ("k3", None)], "k string, v int")
    got = sorted(tuple(r) for r in change_feed(a, b, "k", ["v"]).collect())
    assert got == [("k1", "delete", 1), ("k2", "update_postimage", 3), ("k2", "update_preimage", 2),
                   ("k3", "insert", None)]


def test_point_in_time_join_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    feats = [("C1" if i % 3 else f"C{i % 5}", base + dt.timedelta(days=rnd.randint(0, 120)),
              f"f{rnd.randint(0, 3)}", str(i)) for i in range(60)]
    spine = [(f"o{i}", rnd.choice(["C1", "C2", "C3", None]), base + dt.timedelta(days=rnd.randint(-5, 130)))
             for i in range(80)]
    fdf = spark.createDataFrame(feats, "customer_id string, exported_at timestamp, export_file string, value string")
    sdf = spark.createDataFrame(spine, "order_id string, customer_id string, created_at timestamp")
    got = {r.order_id: (r.known_at, r.value) for r in point_in_time_join(
        sdf, fdf, "customer_id", "created_at", "exported_at", ["export_file"], ["value"]).collect()}
    for oid, cid, at in spine:
        cands = [f for f in feats if f[0] == cid and f[1] <= at]
        want = max(cands, key=lambda f: (f[1], f[2], f[3])) if cands and cid else None
        assert got[oid] == ((want[1], want[3]) if want else (None, None))
        if got[oid][0] is not None:
            assert got[oid][0] <= at


def test_secure_view_roles(spark):
    df = spark.createDataFrame([("C1", "FR", None, None, None, "a***@example.com", "XXXXXX0123")],
                               "customer_id string, country string, signup_date date, age int, "
                               "lifetime_value double, email_masked string, phone_masked string")
    assert masters.secure_customers(df, "analyst").count() == 1
    assert masters.secure_customers(df, "ml_engineer").count() == 0
    assert masters.secure_customers(df, "ml_engineer").columns == masters.SECURE_CUSTOMER_COLUMNS
    try:
        masters.secure_customers(df, "intern")
    except PermissionError:
        pass
    else:
        raise AssertionError("an unknown role must be refused")


def test_master_stream_applies_exports_one_by_one(spark, scratch):
    from cartwheel.sources.store import TableStore
    from cartwheel.streaming.masters_stream import customer_master_stream
    df = spark.createDataFrame(ROWS, CRM)
    for name in sorted({r[-2] for r in ROWS}):
        df.filter(df.export_file == name).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
    store = TableStore(spark, f"{scratch}/store")
    got = customer_master_stream(spark, f"{scratch}/landing/*", store)
    want = masters.customer_master(df).select(*masters.MASTER_COLUMNS)
    assert as_set(got) == as_set(want)
    batches = store.published_batches("customer_master")
    assert len(batches) == len({r[-2] for r in ROWS})
    brought = [df.filter(df.export_file == name).select("customer_id").dropna().distinct().count() for name in {r[-2] for r in ROWS}]
    assert sorted(spark.read.parquet(path).count() for path in batches.values()) == sorted(brought)
    again = customer_master_stream(spark, f"{scratch}/landing/*", store)
    assert as_set(again) == as_set(want)
