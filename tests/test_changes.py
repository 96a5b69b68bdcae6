"""State as a log of changes, one writer at a time, and Gold from matched orders."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from histlake.operators import gold as G
from histlake.operators import temporal as T
from histlake.plans import common, lake
from histlake.plans.pipeline import Lake
from histlake.plans.writers import LakeTaken, WriterMarks

import scenario

BATCHES = [("b1", 1), ("b2", 2)]
#: An order that waits for its product, which arrives with the second batch.
EARLY = ("b1", "R90", "K10", "T9", "1", "5", "2025-03-06 10:00:00", "2025-03-06 10:00:00")


@pytest.fixture(scope="module")
def applied(spark, tmp_path_factory):
    """A lake after both batches with everything published, and its feeds."""
    products = scenario.PRODUCTS + [("b2", "T9", "Rake", "Garden", "2025-04-02 00:00:00")]
    folder = scenario.write_tables(spark, str(tmp_path_factory.mktemp("feeds")), orders=scenario.ORDERS + scenario.UNMATCHED + [EARLY], products=products)
    made = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    lake.run_apply(made, common.feeds(spark, folder), BATCHES, publish=True)
    return made


def test_a_batch_writes_only_what_it_changes(spark, applied):
    rows = {(r.batch_id, r.key): (r.operation, str(r.previous_updated_at), r.changed_fields) for r in applied.change_log().filter("entity = 'customers'").collect()}
    assert rows == {
        ("b1", "K10"): ("insert", "None", None),
        ("b1", "K11"): ("insert", "None", None),
        ("b1", "K13"): ("insert", "None", None),
        ("b2", "K10"): ("replace", "2025-03-04 08:00:00", ["city", "tier"]),
        ("b2", "K11"): ("replace", "2025-03-02 17:45:10", ["is_deleted"]),
    }
    counts = {(r.batch_id, r.entity): tuple(r)[2:] for r in lake.state_diff(applied).collect()}
    assert counts[("b2", "customers")] == (0, 2, 1, 1)
    assert counts[("b2", "products")] == (1, 0, 2, 2)
    assert counts[("b1", "orders")] == (3, 0, 0, 0)


def test_reading_the_state_moves_no_rows(spark, applied):
    for e in ("customers", "orders", "products"):
        assert "Exchange" not in applied.state(e)._jdf.queryExecution().executedPlan().toString()


def test_compaction_changes_nothing_for_readers(spark, applied):
    read = lambda made: {e: sorted(tuple(r) for r in made.state(e).collect()) for e in ("customers", "orders", "products")}
    before = read(applied)
    applied.compact()
    again = Lake(spark, applied.root)
    assert ("b2", "compacted") in again.done() and read(again) == before
    assert sorted(r.customer_id for r in again.state("customers", "b1").collect()) == ["K10", "K11", "K13"]
    assert again.change_log().count() == 5 + 6 + 3


def test_orders_are_held_until_they_match(spark, applied):
    found = {b: applied.done()[(b, "matched")] for b, _ in BATCHES}
    assert all(f["published"] for f in found.values())
    assert [(f["published_orders"], f["held_orders"], f["newly_held"], f["released"]) for f in found.values()] == [(2, 1, 1, 0), (4, 2, 2, 1)]
    assert Decimal(found["b2"]["published_revenue"]) == Decimal("77.00") and Decimal(found["b2"]["held_revenue"]) == Decimal("16.90")
    assert {r.order_id: r.lacks for r in applied.held_orders().collect()} == {"R104": ["product"], "R105": ["customer_version"]}


def test_a_second_writer_is_refused_until_it_takes_over(spark, scratch):
    first, second = WriterMarks(spark, f"{scratch}/_writers"), WriterMarks(spark, f"{scratch}/_writers")
    first.claim()
    with pytest.raises(LakeTaken):
        second.claim()
    second.claim(take_over=True)
    with pytest.raises(LakeTaken):
        first.check()
    second.check()
    second.release()
    first.claim()
    first.check()


def test_a_run_is_refused_while_another_holds_the_lake(spark, scratch):
    with Lake(spark, scratch).writing(), pytest.raises(LakeTaken):
        lake.refresh(Lake(spark, scratch), {}, [])
    assert lake.refresh(Lake(spark, scratch), {}, []) == []


def test_one_join_gives_the_facts_after_every_batch(spark, tmp_path_factory, scratch):
    # Made-up feed: K10 moves twice, T8 is renamed, R100 amended, and customer K14 and product T99 come after their orders.
    customers = scenario.CUSTOMERS + [
        ("b3", "K10", "Noor Haddad", "noor@shop.test", "faro", "gold", "0", "2025-04-12 00:00:00"),
        ("b3", "K14", "Ada Lund", "ada@shop.test", "oslo", "basic", "0", "2025-03-01 00:00:00"),
    ]
    orders = scenario.ORDERS + scenario.UNMATCHED + [
        ("b1", "R106", "K14", "T8", "1", "3", "2025-03-11 00:00:00", "2025-03-11 00:00:00"),
        ("b2", "R100", "K10", "T8", "1", "9", "2025-04-11 00:00:00", "2025-04-11 00:00:00"),
        ("b3", "R103", "K10", "T8", "5", "7.25", "2025-04-13 00:00:00", "2025-04-13 00:00:00"),
    ]
    products = scenario.PRODUCTS + [("b2", "T8", "Long hose", "Garden", "2025-04-02 00:00:00"), ("b3", "T99", "Rake", "Garden", "2025-05-02 00:00:00")]
    folder = scenario.write_tables(spark, str(tmp_path_factory.mktemp("facts")), customers=customers, orders=orders, products=products)
    feeds, made = common.feeds(spark, folder), Lake(spark, scratch)

    def check(*batches):
        for b in batches:
            known = made.versions().filter(F.col("batch_id").isin(made.applied()[: made.applied().index(b) + 1]))
            joined = G.fact_orders(made.state("orders", b), made.state("products", b), T.dimension(T.with_bounds(known)))
            assert sorted(map(str, made.facts(b).collect())) == sorted(map(str, joined.collect())), b

    lake.run_apply(made, feeds, BATCHES, snapshot=True)
    check("b1", "b2")
    assert len(os.listdir(f"{scratch}/facts")) == 1
    lake.run_apply(made, feeds, [("b3", 3)])
    check("b3")
    made.snapshot("b3", 3)
    check("b3")
