"""The stale-update guard and the upsert flavours, row by row."""

import datetime as dt

from histlake.contracts import CUSTOMERS
from histlake.operators import merge as M

COLS = "customer_id string, name string, email string, city string, tier string, is_deleted boolean, updated_at timestamp, _hash string, batch_id string"
T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)


def row(cid, city, at, h, batch):
    return (cid, "n", "e@x.io", city, "GOLD", False, at, h, batch)


def frames(spark):
    current = spark.createDataFrame(
        [row("new_older", "a", T2, "h1", "b1"), row("same", "a", T2, "h1", "b1"), row("conflict", "a", T2, "h1", "b1"),
         row("newer", "a", T1, "h1", "b1"), row("absent", "a", T1, "h1", "b1")],
        COLS,
    )
    incoming = spark.createDataFrame(
        [row("new_older", "b", T1, "h2", "b2"), row("same", "a", T2, "h1", "b2"), row("conflict", "b", T2, "h2", "b2"),
         row("newer", "b", T3, "h2", "b2"), row("fresh", "b", T1, "h2", "b2")],
        COLS,
    )
    return current, incoming


def test_guard_table(spark):
    current, incoming = frames(spark)
    kinds = {r.customer_id: r.kind for r in M.stale_updates(incoming, current, CUSTOMERS).collect()}
    assert kinds == {"new_older": "older", "conflict": "same_time_changed"}


def test_upsert_newer(spark):
    current, incoming = frames(spark)
    out = {r.customer_id: (r.city, r.batch_id) for r in M.upsert_newer(current, incoming, CUSTOMERS).collect()}
    assert out == {
        "new_older": ("a", "b1"),
        "same": ("a", "b1"),
        "conflict": ("a", "b1"),
        "newer": ("b", "b2"),
        "absent": ("a", "b1"),
        "fresh": ("b", "b2"),
    }


def test_newer_row_can_set_city_to_null(spark):
    current = spark.createDataFrame([row("c", "a", T1, "h1", "b1")], COLS)
    incoming = spark.createDataFrame([row("c", None, T2, "h2", "b2")], COLS)
    (r,) = M.upsert_newer(current, incoming, CUSTOMERS).collect()
    assert r.city is None and r.batch_id == "b2"


def test_replace_and_delete_by_key(spark):
    current, incoming = frames(spark)
    replaced = {r.customer_id: r.batch_id for r in M.replace_by_key(current, incoming, CUSTOMERS).collect()}
    assert replaced == {"new_older": "b2", "same": "b2", "conflict": "b2", "newer": "b2", "fresh": "b2", "absent": "b1"}
    kept = [r.customer_id for r in M.delete_by_key(current, incoming, CUSTOMERS).collect()]
    assert kept == ["absent"]
