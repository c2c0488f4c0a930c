"""Identity groups, baskets and erasure on made-up rows."""

from collections import Counter
from itertools import combinations

from cartwheel.plans import erasure, relations
from cartwheel.sources.store import TableStore


def test_one_person_through_a_long_chain_of_emails(spark):
    n = 300  # customer k and k + 1 share an email
    rows = [(f"C{k:04d}", f" Mail{k // 2 if odd else (k + 1) // 2 + n}@shop.example ") for k in range(n) for odd in (0, 1)]
    rows += [("c0000 ", None), ("D1", "a@b.c"), ("D1", "a@b.c"), ("D2", "no mail"), ("D3", "no mail"), (None, "a@b.c")]
    groups = relations.customer_identity_groups(spark.createDataFrame(rows, "customer_id string, email string"))
    got = {row.customer_id: (row.person_id, row.group_size) for row in groups.collect()}
    want = {f"C{k:04d}": ("C0000", n + 1) for k in range(n)} | {"c0000 ": ("C0000", n + 1)}
    assert got == want | {name: (name, 1) for name in ("D1", "D2", "D3")}


def test_a_large_basket_is_shared_by_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(relations, "BLOCK", 7)
    baskets = {("a", "2024-01-05"): range(60), ("a", "2024-02-05"): range(50, 70), ("b", "2024-01-31"): [1, 2], ("c", "2024-01-01"): [5]}
    rows = [(who, f"p{k:02d}", day) for (who, day), items in baskets.items() for k in items]
    rows += rows[:5] + [(None, "p01", "2024-01-01"), ("b", None, "2024-01-02"), ("b", "p09", None)]
    orders = spark.createDataFrame(rows, "customer_id string, product_id string, day string").selectExpr(
        "customer_id", "product_id", "cast(day as timestamp) created_at")
    got = {(r.product_a, r.product_b): (r.baskets, r.customers) for r in relations.product_affinity_pairs(orders).collect()}
    met = [((f"p{x:02d}", f"p{y:02d}"), who) for (who, _), items in baskets.items() for x, y in combinations(sorted(items), 2)]
    baskets_with, buyers = Counter(pair for pair, _ in met), Counter(pair for pair, _ in set(met))
    assert got == {pair: (n, buyers[pair]) for pair, n in baskets_with.items()}


def test_a_second_erasure_changes_nothing(spark, scratch):
    crm = spark.createDataFrame([("C1", "x"), (" c1", "y"), ("C2", "z"), (None, "n")], "customer_id string, email string")
    orders = spark.createDataFrame([("C1", "1"), ("C2", "2"), ("C2", "2")], "customer_id string, order_id string")
    records = spark.createDataFrame(
        [("C1", bytearray(b"{}")), ("k", bytearray(b'{"user_id": "c1 "}')), ("k", None), ("C2", bytearray(b"x"))],
        "partition_key string, data binary")
    job = erasure.CustomerErasure(spark, TableStore(spark, scratch))
    requests = spark.createDataFrame([("c1",), (None,)], "customer_id string")
    raw = {"crm_exports": crm, "order_changes": orders, "stream_records": records}
    report = sorted(map(tuple, job.run(raw, requests).collect()))
    assert report == [("crm_exports", 4, 2, 0, 2), ("order_changes", 3, 0, 1, 3), ("stream_records", 4, 2, 0, 2)]
    erased = {name: job.read(name) for name in raw}
    assert sorted(map(tuple, erased["order_changes"].collect()), key=repr) == [("C2", "2"), ("C2", "2"), (None, "1")]
    again = sorted(map(tuple, job.run(erased, requests.limit(0)).collect()))  # earlier requests still hold
    assert again == [("crm_exports", 2, 0, 0, 2), ("order_changes", 3, 0, 0, 3), ("stream_records", 2, 0, 0, 2)]
    assert all(job.read(name).exceptAll(rows).isEmpty() for name, rows in erased.items())
