"""Late changes, joins by time order and running totals against brute force."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from histlake.operators import temporal as T
from histlake.plans import gold, history, state

import scenario

START = dt.datetime(2025, 1, 1)


def times(rng, n, step=6):
    """Instants on a coarse grid, so that ties and exact boundaries occur."""
    return [START + dt.timedelta(hours=step * rng.randrange(240)) for _ in range(n)]


def test_join_by_order_equals_the_interval_join(spark):
    rng = random.Random(3)
    versions = {(f"c{rng.randrange(6)}", t, rng.random() < 0.2) for t in times(rng, 150)}
    versions = {(c, t): d for c, t, d in versions}
    history_rows = [(c, "n", "e", f"city{i}", "GOLD", d, t, t) for i, ((c, t), d) in enumerate(versions.items())]
    schema = "customer_id string, name string, email string, city string, tier string, is_deleted boolean, updated_at timestamp, valid_from timestamp"
    dim = T.dimension(T.with_bounds(spark.createDataFrame(history_rows, schema)))
    facts = [(i, f"c{rng.randrange(8)}", t) for i, t in enumerate(times(rng, 400))] + [(900, None, START), (901, "c1", None)]
    facts = spark.createDataFrame(facts, "order_id long, customer_id string, ordered_at timestamp")
    rows = lambda found: sorted((tuple(r) for r in found.select("order_id", "customer_version_key", "customer_city_at_order").collect()))
    assert rows(T.point_in_time_by_order(facts, dim)) == rows(T.point_in_time_join(facts, dim))


def test_running_totals_equal_adding_up(spark):
    rng = random.Random(4)
    facts = [(f"c{rng.randrange(3)}", t, Decimal(rng.randrange(9999)) / 100) for t in times(rng, 300)]
    points = [(i, f"c{rng.randrange(4)}", t) for i, t in enumerate(times(rng, 80))]
    found = T.totals_before(
        spark.createDataFrame(points, "i int, customer_id string, point timestamp"),
        spark.createDataFrame(facts, "customer_id string, at timestamp, amount decimal(20,2)"),
        "customer_id", "at", "amount",
    )
    want = {i: [a for k, at, a in facts if k == c and at < t] for i, c, t in points}
    assert {r.i: (r.n, r.total) for r in found.collect()} == {i: (len(a), sum(a, Decimal(0))) for i, a in want.items()}


def test_late_changes_take_their_place(spark, tmp_path):
    # Made-up late rows: b3 brings a change of K10 between its two versions, and two versions of K13 at one time.
    late = ("b3", "K10", "Noor Haddad", "noor@shop.test", "faro", "basic", "0", "2025-03-20 00:00:00")
    twice = [("b3", "K13", "Ines Prado", "ines@shop.test", c, "gold", "0", "2025-05-02 00:00:00") for c in ("braga", "evora")]
    batches = scenario.BATCHES + [("b3", 3, dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1, 3))]
    order = ("b1", "R106", "K10", "T7", "1", "2", "2025-03-25 00:00:00", "2025-03-25 00:00:00")
    folder = scenario.write_tables(spark, str(tmp_path / "feeds"), customers=scenario.CUSTOMERS + [late, *twice], orders=scenario.ORDERS + [order], batches=batches)
    history.write_corrected(spark, folder, str(tmp_path / "corrected"))
    rows = spark.read.parquet(str(tmp_path / "corrected/versions")).filter("customer_id != 'K11'").collect()
    assert {(r.customer_id, r.city, str(r.valid_from), str(r.valid_to), r.batch_id, r.late) for r in rows} == {
        ("K10", "Lisbon", "2025-03-04 08:00:00", "2025-03-20 00:00:00", "b1", False),
        ("K10", "Faro", "2025-03-20 00:00:00", "2025-04-10 09:30:00", "b3", True),
        ("K10", "Porto", "2025-04-10 09:30:00", "None", "b2", False),
        ("K13", "Porto Alegre", "2025-03-21 06:15:00", "None", "b1", False),
    }
    assert sorted(r.city for r in spark.read.parquet(str(tmp_path / "corrected/ambiguous")).collect()) == ["Braga", "Evora"]
    moved = {r.city: (r.published_orders, str(r.published_revenue), r.corrected_orders, str(r.corrected_revenue)) for r in gold.restated_revenue_by_city(spark, folder).collect()}
    assert moved["Lisbon"] == (2, "39.50", 1, "37.50") and moved["Faro"] == (0, "0.00", 1, "2.00")
    assert moved["Porto"] == (1, "14.50", 1, "14.50") and moved[None] == (1, "20.00", 1, "20.00")


def test_spend_around_tier_changes_and_name_drift_equal_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lh = gold.warehouse(spark, folder, shared=True)
    dim, orders = lh.models.dim.orderBy("customer_id", "valid_from").collect(), lh.orders.collect()
    applied = [b for b in lh.replay.batches.filter(lh.replay.batches.seq < lh.replay.limit()).collect()]
    first, last, span = min(b.window_start for b in applied), max(b.window_end for b in applied), dt.timedelta(days=30)
    placed = defaultdict(list)
    for o in orders:
        placed[o.customer_id].append((o.ordered_at, o.order_amount))
    want = defaultdict(lambda: [0, 0, Decimal(0), 0, Decimal(0)])
    for a, b in zip(dim, dim[1:]):
        t = b.valid_from
        if a.customer_id == b.customer_id and a.tier != b.tier and t - span >= first and t + span <= last:
            row = want[(a.tier, b.tier)]
            row[0] += 1
            for at, amount in placed[a.customer_id]:
                if t - span <= at < t + span:
                    side = 1 if at < t else 3
                    row[side], row[side + 1] = row[side] + 1, row[side + 1] + amount
    found = {(r.from_tier, r.to_tier): [r.changes, r.orders_before, r.revenue_before, r.orders_after, r.revenue_after] for r in gold.spend_around_tier_change(spark, folder).collect()}
    assert found == want and found
    drift = {(r.order_id, r.name_at_order, r.current_name) for r in state.product_name_drift(spark, folder).collect()}
    names, now = defaultdict(list), {p.product_id: p.product_name for p in lh.products.collect()}
    for r in lh.replay.entities["products"].newest.filter(lh.replay.entities["products"].newest.seq < lh.replay.limit()).collect():
        names[r.product_id].append((r.updated_at, r.product_name))
    then = {o: max((v for v in names[o.product_id] if v[0] <= o.ordered_at), default=(None, None))[1] for o in orders}
    assert drift == {(o.order_id, n, now[o.product_id]) for o, n in then.items() if n is not None and n != now[o.product_id]}
