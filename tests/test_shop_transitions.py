"""Shop state transitions on small rows built in the test."""

from datetime import datetime

from pyspark.sql import functions as F

from shoplake.functions.text import first_name, last_names
from shoplake.plans import shop as H

A, B, C = b"\x0a" * 16, b"\x0b" * 16, b"\x0c" * 16
P1, P2 = b"\x01" * 16, b"\x02" * 16


def _carts(spark):
    t = datetime(2026, 9, 1)
    return spark.createDataFrame([(A, A, "active", t, t), (B, B, "active", t, t), (C, A, "purchased", t, t)],
                                 "id binary, account_id binary, status string, created_at timestamp, updated_at timestamp")


def _items(spark):
    return spark.createDataFrame([(b"\x11" * 16, A, A, P1, 2), (b"\x12" * 16, A, A, P2, 1), (b"\x13" * 16, B, B, P1, 1)],
                                 "id binary, cart_id binary, account_id binary, product_id binary, quantity int")


def test_abandon(spark):
    products = spark.createDataFrame([("01010101-0101-0101-0101-010101010101", 10.005),
                                      ("02020202-0202-0202-0202-020202020202", 1.0)], "product_id string, price_eur double")
    ids = spark.createDataFrame([(A,), (C,)], "id binary")
    carts, items, events = H.abandon_carts(_carts(spark), _items(spark), products, ids, datetime(2026, 9, 2))
    status = {bytes(r.id): r.status for r in carts.collect()}
    assert status == {A: "abandoned", B: "active", C: "purchased"}
    assert [bytes(r.cart_id) for r in items.collect()] == [B]
    ev = events.collect()
    assert len(ev) == 1 and ev[0].value_eur == 21.01 and ev[0].items == 2


def test_delete_accounts_guard_and_cascade(spark):
    accounts = spark.createDataFrame([(A,), (B,)], "id binary")
    purchases = spark.createDataFrame([(b"\x99" * 16, B)], "id binary, account_id binary")
    out = H.delete_accounts(accounts, purchases, _carts(spark), _items(spark),
                            spark.createDataFrame([(A,), (B,)], "id binary"))
    assert [bytes(r.id) for r in out["accounts"].collect()] == [B]
    assert [bytes(r.id) for r in out["refused"].collect()] == [B]
    assert {bytes(r.cart_id) for r in out["cart_items"].collect()} == {B}


def test_delete_purchases(spark):
    purchases = spark.createDataFrame([(A,), (B,)], "id binary")
    lines = spark.createDataFrame([(P1, A), (P2, A), (C, B)], "id binary, purchase_id binary")
    heads, rest = H.delete_purchases(purchases, lines, spark.createDataFrame([(A,)], "id binary"))
    assert [bytes(r.id) for r in heads.collect()] == [B]
    assert [bytes(r.id) for r in rest.collect()] == [C]


def test_name_split(spark):
    df = spark.createDataFrame([("  Ada  Lovelace King ",), ("Plato",), ("",), (None,)], "n string")
    got = [(r[0], r[1]) for r in df.select(first_name(F.col("n")), last_names(F.col("n"))).collect()]
    assert got == [("Ada", "Lovelace King"), ("Plato", None), (None, None), (None, None)]


def test_ga4_items(spark):
    lines = spark.createDataFrame([("p", "b", "B", 2.5, 2), ("p", "a", "A", 1.0, 1)],
                                  "purchase_id string, product_id string, name_snapshot string, unit_price_eur double, quantity int")
    r = H.ga4_items(lines).first()
    assert r.value == 6.0 and [i.item_id for i in r.items] == ["a", "b"]
