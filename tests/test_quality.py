"""Each check reports its planted fault, and correct input gives no rows."""

import datetime as dt
from decimal import Decimal

from histlake.operators import gold as G
from histlake.operators import quality as Q

D = dt.datetime
DIM = "customer_version_key string, customer_id string, valid_from timestamp, valid_to timestamp, is_current boolean, is_deleted boolean"


def test_duplicates_and_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r.value, r.copies) for r in Q.duplicates(df, "k").collect()] == [("a", 2)]
    assert Q.null_rows(df, "k").count() == 2
    assert {r.column_name: r.null_rows for r in Q.null_counts(df, ["k"]).collect()} == {"k": 2}
    assert Q.null_counts(spark.createDataFrame([("",)], "k string"), ["k"]).first().null_rows == 0


def test_one_current(spark):
    dim = spark.createDataFrame(
        [("v1", "C1", D(2025, 1, 1), None, True, False), ("v2", "C1", D(2025, 2, 1), None, True, False),
         ("v3", "C2", D(2025, 1, 1), D(2025, 2, 1), False, False), ("v4", "C3", D(2025, 1, 1), None, True, True)],
        DIM,
    )
    assert sorted((r.customer_id, r.current_versions) for r in Q.one_current(dim).collect()) == [("C1", 2), ("C2", 0)]


def test_no_overlap_reports_overlaps_and_empty_ranges_but_not_gaps(spark):
    dim = spark.createDataFrame(
        [
            ("a", "C1", D(2025, 1, 1), D(2025, 1, 10), False, False),
            ("b", "C1", D(2025, 1, 5), None, True, False),  # overlaps the previous
            ("c", "C2", D(2025, 1, 1), D(2025, 1, 1), False, False),  # empty
            ("d", "C3", D(2025, 1, 1), D(2025, 1, 2), False, False),
            ("e", "C3", D(2025, 1, 5), None, True, False),  # gap before, allowed
            ("f", "C4", D(2025, 1, 1), None, True, False),
            ("g", "C4", D(2025, 2, 1), None, True, False),  # open version with a successor
        ],
        DIM,
    )
    got = sorted((r.customer_id, r.problem) for r in Q.no_overlap(dim).collect())
    assert got == [("C1", "overlap"), ("C2", "empty_or_inverted"), ("C4", "overlap")]


def test_reconcile(spark):
    schema = "order_id string, order_amount decimal(20,2)"
    orders = spark.createDataFrame([("O1", Decimal("1.00")), ("O2", None)], schema)
    assert Q.reconcile(orders, orders).count() == 0
    doubled = orders.unionByName(orders.limit(1))
    (row,) = Q.reconcile(orders, doubled).collect()
    assert (row.silver_rows, row.fact_rows, str(row.silver_amount), str(row.fact_amount)) == (2, 3, "1.00", "2.00")
    empty = spark.createDataFrame([], schema)
    assert Q.reconcile(empty, empty).count() == 0


def test_gate_lists_every_check(spark):
    cust = spark.createDataFrame([("C1", D(2025, 1, 1)), ("C1", None)], "customer_id string, updated_at timestamp")
    orders = spark.createDataFrame([("O1", Decimal("1.00"))], "order_id string, order_amount decimal(20,2)")
    products = spark.createDataFrame([("P1",)], "product_id string")
    out = {r.check_name: r.violations for r in G.gate(G.SOURCE_CHECKS, "source", {"customers": cust, "orders": orders, "products": products}).collect()}
    assert len(out) == 7
    assert out["unique:customers.customer_id"] == 1 and out["not_null:customers.updated_at"] == 1
    assert out["unique:orders.order_id"] == 0
