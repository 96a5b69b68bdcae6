"""Conforming: normalize, validate, detect conflicts, keep the newest valid row."""

from pyspark.sql import functions as F

from histlake.contracts import CUSTOMERS, ORDERS, PRODUCTS
from histlake.operators import conform as C

from feeds import feed

B = "b1"


def customer(cid, name="Ann", email="ann@x.io", city="delhi", tier="basic", deleted="false", at="2025-01-01 00:00:00", batch=B):
    return (batch, cid, name, email, city, tier, deleted, at)


def conformed(spark, rows, contract=CUSTOMERS, entity="customers"):
    flagged = C.flag_rows(feed(spark, entity, rows), contract)
    return {r[contract.key]: r for r in C.conform(flagged, contract).collect()}


def test_normalization(spark):
    rows = conformed(spark, [customer(" C1 ", email=" Ann@X.IO ", city="new  delhi", tier=" gold")])
    r = rows["C1"]
    assert (r.email, r.city, r.tier, r.is_deleted) == ("ann@x.io", "New  Delhi", "GOLD", False)


def test_invalid_newest_row_lets_older_valid_row_win(spark):
    rows = conformed(
        spark,
        [customer("C1", city="old", at="2025-01-01 00:00:00"), customer("C1", city="new", tier="silver", at="2025-01-02 00:00:00")],
    )
    assert rows["C1"].city == "Old"


def test_exact_and_normalized_duplicates_collapse(spark):
    rows = conformed(spark, [customer("C1"), customer("C1"), customer("C1", email="ANN@x.io ")])
    assert list(rows) == ["C1"]


def test_conflict_at_superseded_time_fails_the_batch(spark):
    rows = conformed(
        spark,
        [
            customer("C1", city="a", at="2025-01-01 00:00:00"),
            customer("C1", city="b", at="2025-01-01 00:00:00"),
            customer("C1", city="c", at="2025-01-05 00:00:00"),
            customer("C2", batch="b2"),
        ],
    )
    assert list(rows) == ["C2"]


def test_conflicts_report_versions_and_rows(spark):
    flagged = C.flag_rows(
        feed(spark, "customers", [customer("C1", city="a"), customer("C1", city="a"), customer("C1", city="b")]), CUSTOMERS
    )
    (row,) = C.version_conflicts(C.valid_rows(flagged, CUSTOMERS), CUSTOMERS).collect()
    assert (row.versions, row.rows) == (2, 3)


def test_null_equals_null_in_attributes(spark):
    rows = conformed(spark, [customer("C1", name=None, city=None), customer("C1", name=None, city=None)])
    assert rows["C1"].name is None


def test_quarantine_rules_and_raw(spark):
    flagged = C.flag_rows(
        feed(spark, "customers", [customer("", email="bad", tier="gold\t", deleted="yes", at="12:30:00")]), CUSTOMERS
    )
    (q,) = C.quarantine(flagged, CUSTOMERS).collect()
    assert q.failed_rules == ["email_invalid", "is_deleted_invalid", "key_empty", "tier_invalid", "updated_at_invalid"]
    assert q.reject_reason == "contract_validation_failed"
    assert q.raw == '{"city":"delhi","customer_id":"","email":"bad","is_deleted":"yes","name":"Ann","tier":"gold\\t","updated_at":"12:30:00"}'


def order(oid, qty="2", price="50.00", cust="C1", prod="P1", at="2025-01-01 12:00:00", upd="2025-01-01 12:00:00", batch=B):
    return (batch, oid, cust, prod, qty, price, at, upd)


def test_order_rules(spark):
    flagged = C.flag_rows(
        feed(
            spark,
            "orders",
            [
                order("O1"),
                order("O2", qty="07"),
                order("O3", price="-0.005"),
                order("O4", price="-0.004"),
                order("O5", cust=" "),
                order("O6", qty="2147483647", price="9999999999999999.99"),
            ],
        ),
        ORDERS,
    )
    rules = {r.order_id: r.failed_rules for r in flagged.collect()}
    assert rules["O1"] == [] and rules["O4"] == []
    assert rules["O2"] == ["quantity_invalid"]
    assert rules["O3"] == ["unit_price_invalid"]
    assert rules["O5"] == ["customer_id_empty"]
    assert rules["O6"] == ["amount_overflow"]
    amounts = {r.order_id: r.order_amount for r in flagged.collect()}
    assert str(amounts["O1"]) == "100.00" and str(amounts["O4"]) == "0.00"


def test_products_empty_after_trim_is_invalid(spark):
    flagged = C.flag_rows(
        feed(spark, "products", [(B, "P1", "  ", "Toys", "2025-01-01 00:00:00"), (B, "P2", "Mug", None, "2025-01-01 00:00:00")]),
        PRODUCTS,
    )
    rules = {r.product_id: r.failed_rules for r in flagged.collect()}
    assert rules == {"P1": ["product_name_empty"], "P2": ["category_empty"]}


def test_metrics_count_superseded_rows_in_neither(spark):
    flagged = C.flag_rows(
        feed(
            spark,
            "customers",
            [customer("C1", at="2025-01-01 00:00:00"), customer("C1", at="2025-01-02 00:00:00"), customer("C2", tier="x")],
        ),
        CUSTOMERS,
    )
    (m,) = C.batch_metrics(flagged, CUSTOMERS).collect()
    assert (m.input, m.accepted_unique, m.rejected, m.conflicts) == (3, 1, 1, 0)


def test_hash_and_raw_line_are_made_only_where_used(spark):
    text = lambda c: F.col("id").cast("string").alias(c)
    flagged = C.flag_rows(spark.range(1).select(*[text(c) for c in ("batch_id", *ORDERS.fields)]), ORDERS)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    valid = plan(flagged.filter("_valid").select(*ORDERS.columns))
    assert "sha2(" not in valid and "StructsToJson" not in valid and "_record" not in valid
    # The line of a rejected row is written above the filter that finds it.
    rejected = plan(C.quarantine(flagged, ORDERS))
    assert rejected.index("StructsToJson") < rejected.index("Filter")
