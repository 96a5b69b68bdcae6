"""The two-batch scenario end to end, by replay and by the incremental lake."""

from decimal import Decimal

import pytest

from histlake.plans import gold, history, lake, state

import scenario


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return scenario.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_history_versions(spark, tables):
    rows = {(r.customer_id, r.city, str(r.valid_from), str(r.valid_to)) for r in history.history_backfill(spark, tables).collect()}
    assert rows == {
        ("K10", "Lisbon", "2025-03-04 08:00:00", "2025-04-10 09:30:00"),
        ("K10", "Porto", "2025-04-10 09:30:00", "None"),
        ("K11", None, "2025-03-02 17:45:10", "2025-04-15 00:00:00"),
        ("K11", None, "2025-04-15 00:00:00", "None"),
        ("K13", "Porto Alegre", "2025-03-21 06:15:00", "None"),
    }


def test_facts_take_the_version_valid_at_order_time(spark, tmp_path):
    folder = scenario.write_tables(spark, str(tmp_path), orders=scenario.ORDERS + scenario.UNMATCHED)
    facts = {
        r.order_id: (r.customer_city_at_order, r.customer_tier_at_order, r.product_name, str(r.order_amount))
        for r in gold.fact_orders(spark, folder).collect()
    }
    assert facts == {
        "R100": ("Lisbon", "BASIC", "Trowel", "37.50"),
        "R101": (None, "PLATINUM", "Hose", "20.00"),
        "R103": ("Porto", "GOLD", "Hose", "14.50"),
        "R104": ("Porto", "GOLD", None, "4.40"),
        "R105": (None, None, "Trowel", "12.50"),
    }


def test_resend_keeps_batch_of_first_setting(spark, tables):
    rows = {r.customer_id: r.batch_id for r in state.silver_customers(spark, tables).collect()}
    assert rows == {"K10": "b2", "K11": "b2", "K13": "b1"}


def test_incremental_lake_equals_replay(spark, tables):
    replayed = sorted(tuple(r) for r in history.history_backfill(spark, tables).collect())
    built = sorted(tuple(r) for r in lake.customer_history(spark, tables).collect())
    assert built == replayed
    report = lake.incremental_refresh(spark, tables).collect()
    assert [r.status for r in report] == ["published", "published"]
    assert [r.history_rows for r in report] == [3, 5]
    assert report[-1].revenue == Decimal("72.00")


def test_metrics_of_the_first_batch(spark, tables):
    rows = {(r.batch_id, r.entity): (r.input, r.accepted_unique, r.rejected) for r in lake.apply_batch(spark, tables).collect()}
    assert rows[("b1", "customers")] == (4, 3, 1)
    assert rows[("b1", "orders")] == (3, 2, 1)
    assert rows[("b2", "customers")] == (3, 3, 0)


def test_resume_after_any_stop_equals_uninterrupted(spark, tables):
    full = [tuple(r) for r in lake.incremental_refresh(spark, tables).collect()]
    for stop in [(1, "land:data"), (1, "state:customers"), (2, "applied"), (2, "snapshot"), (2, "gold:fact_orders")]:
        resumed = [tuple(r) for r in lake.resume_after_stop(spark, tables, stop_after=stop).collect()]
        assert resumed == full, stop
