"""Safety of the incremental lake: refusals leave state untouched."""

import pytest

from histlake.plans import common
from histlake.plans.lake import run_apply
from histlake.plans.pipeline import Lake, StateExists, batch_lines

import scenario


@pytest.fixture()
def tables(spark, tmp_path_factory):
    return scenario.write_tables(spark, str(tmp_path_factory.mktemp("lake")))


BATCHES = [("b1", 1), ("b2", 2)]


def test_first_load_refuses_existing_state(spark, tables, scratch):
    feeds = common.feeds(spark, tables)
    lake = Lake(spark, scratch)
    run_apply(lake, feeds, BATCHES[:1])
    with pytest.raises(StateExists):
        lake.land("b2", 2, batch_lines(feeds, "b2"))
        lake.apply("b2", 2, first_load=True)
    with pytest.raises(StateExists):
        lake.apply("b1", 1, first_load=True)


def test_tampered_landing_fails_before_any_state_write(spark, tables, scratch):
    feeds = common.feeds(spark, tables)
    lake = Lake(spark, scratch)
    run_apply(lake, feeds, BATCHES[:1])
    before = sorted(tuple(r) for r in lake.state("customers").collect())
    lake.land("b2", 2, batch_lines(feeds, "b2"))
    # Edit a landed row after the manifest was written.
    path = f"{scratch}/bronze/data/batch_id=b2/entity=customers"
    spark.createDataFrame([('{"x":1}',)], "value string").write.mode("overwrite").text(path)
    rows = lake.apply("b2", 2)
    assert {r["status"] for r in rows} == {"failed"}
    assert all(r["input"] is not None for r in rows)
    assert lake.done()[("b2", "applied")]["reason"].startswith("verify")
    assert sorted(tuple(r) for r in lake.state("customers").collect()) == before


def test_conflicting_batch_changes_nothing_and_stops_the_run(spark, tmp_path_factory, scratch):
    # Made-up feed: batch b2 holds two versions of K10 at one time.
    customers = scenario.CUSTOMERS + [("b2", "K10", "Noor Haddad", "noor@shop.test", "faro", "gold", "0", scenario.MOVED)]
    batches = scenario.BATCHES + [("b3", 3, *scenario.BATCHES[1][2:])]
    folder = scenario.write_tables(spark, str(tmp_path_factory.mktemp("conflict")), customers=customers, batches=batches)
    lake = Lake(spark, scratch)
    rows = run_apply(lake, common.feeds(spark, folder), [("b1", 1), ("b2", 2), ("b3", 3)])
    status = {(r["batch_id"], r["entity"]): r["status"] for r in rows}
    assert status[("b1", "orders")] == "applied"
    assert status[("b2", "orders")] == "failed"
    assert status[("b3", "customers")] == "not_run"
    assert lake.applied() == ["b1"]
    assert sorted(r.customer_id for r in lake.state("customers").collect()) == ["K10", "K11", "K13"]


def test_a_batch_is_judged_by_the_state_it_meets(spark, tmp_path_factory, scratch):
    # Made-up feed: b2 is refused for two versions of K11 at one time, so b3 meets the state after b1.
    customers = scenario.CUSTOMERS + [
        ("b2", "K11", "Emeka Obi", "emeka@shop.test", "lagos", "gold", "0", scenario.LEFT),
        ("b3", "K10", "Noor Haddad", "noor@shop.test", "faro", "gold", "0", "2025-04-01 00:00:00"),
    ]
    folder = scenario.write_tables(spark, str(tmp_path_factory.mktemp("judged")), customers=customers)
    lake, ids = Lake(spark, scratch), ["b1", "b2", "b3"]
    lake.land_all([(b, i) for i, b in enumerate(ids, 1)], batch_lines(common.feeds(spark, folder)))
    lake.conform(ids)
    assert [lake.apply(b, i)[0]["status"] for i, b in enumerate(ids, 1)] == ["applied", "failed", "applied"]
    changed = lake.change_log().filter("batch_id = 'b3'").collect()
    assert [(r.key, r.operation, str(r.previous_updated_at)) for r in changed] == [("K10", "replace", "2025-03-04 08:00:00")]
    assert {r.customer_id: r.city for r in lake.state("customers").collect()} == {"K10": "Faro", "K11": None, "K13": "Porto Alegre"}
