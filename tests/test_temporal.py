"""History snapshots, the point-in-time join, salted joins and ordered numbering."""

import datetime as dt

from pyspark.sql import functions as F

from histlake.operators import temporal as T
from histlake.operators.joins import keyed_join
from histlake.operators.ordering import ordered_row_numbers

D = dt.datetime
STATE = "customer_id string, name string, email string, city string, tier string, is_deleted boolean, updated_at timestamp"
VERSIONS = STATE + ", valid_from timestamp"


def test_snapshot_opens_closes_and_repeats_nothing(spark):
    versions = spark.createDataFrame(
        [("C1", "n", "e", "Delhi", "BASIC", False, D(2025, 1, 1), D(2025, 1, 1)), ("C2", "n", "e", "Pune", "GOLD", False, D(2025, 1, 1), D(2025, 1, 1))],
        VERSIONS,
    )
    state = spark.createDataFrame(
        [("C1", "n", "e", "Delhi", "BASIC", False, D(2025, 1, 5)), ("C2", "n", "e", "Pune", "GOLD", False, D(2025, 1, 1)), ("C3", "n", "e", "Goa", "GOLD", True, D(2025, 1, 2))],
        STATE,
    )
    opened = {r.customer_id: r.valid_from for r in T.snapshot(versions, state).collect()}
    assert opened == {"C1": D(2025, 1, 5), "C3": D(2025, 1, 2)}
    again = versions.unionByName(T.snapshot(versions, state))
    assert T.snapshot(again, state).count() == 0
    bounds = {(r.customer_id, r.valid_from): r.valid_to for r in T.with_bounds(again).collect()}
    assert bounds[("C1", D(2025, 1, 1))] == D(2025, 1, 5) and bounds[("C1", D(2025, 1, 5))] is None


def dim(spark):
    history = spark.createDataFrame(
        [
            ("C1", "n", "e", "Delhi", "BASIC", False, D(2025, 1, 1), D(2025, 1, 1), D(2025, 2, 1)),
            ("C1", "n", "e", "Pune", "GOLD", True, D(2025, 2, 1), D(2025, 2, 1), D(2025, 3, 1)),
            ("C1", "n", "e", "Mumbai", "GOLD", False, D(2025, 3, 1), D(2025, 3, 1), None),
        ],
        VERSIONS + ", valid_to timestamp",
    )
    return T.dimension(history)


def test_point_in_time_join(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", D(2025, 1, 15)), ("O2", "C1", D(2025, 3, 1)), ("O3", "C1", D(2025, 2, 10)), ("O4", "C1", D(2024, 12, 1)), ("O5", "C9", D(2025, 1, 15))],
        "order_id string, customer_id string, ordered_at timestamp",
    )
    got = {r.order_id: r.customer_city_at_order for r in T.point_in_time_join(orders, dim(spark)).collect()}
    assert got == {"O1": "Delhi", "O2": "Mumbai", "O3": None, "O4": None, "O5": None}


def test_version_keys_are_stable_and_unique(spark):
    keys = [r.customer_version_key for r in dim(spark).collect()]
    assert len(set(keys)) == 3 and keys == [r.customer_version_key for r in dim(spark).collect()]


def test_partition_of_a_hot_key_is_split(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {name: spark.conf.get(name) for name in small}
    hot = F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 97))
    left = spark.range(0, 40_000, 1, 8).select(hot.alias("k"), (F.col("id") % 50).alias("t"))
    right = spark.createDataFrame([("hot", 0, 25, "a"), ("hot", 25, 99, "b"), ("k1", 0, 99, "c")], "k string, lo long, hi long, v string")
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        joined = keyed_join(left, right, "k", "left", (F.col("t") >= F.col("lo")) & (F.col("t") < F.col("hi")))
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_ordered_row_numbers_are_consecutive(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("x")).repartition(5)
    got = ordered_row_numbers(df, [F.col("x").asc()]).collect()
    assert sorted((r.row_no, r.x) for r in got) == [(i + 1, i) for i in range(500)]
