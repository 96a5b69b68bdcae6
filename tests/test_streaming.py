"""Streaming jobs over the two-batch scenario: same rows as the batch jobs, restart-safe."""

import pytest
from pyspark.sql import functions as F

from histlake.operators import temporal as T
from histlake.plans import common, conforming, state
from histlake.streaming import jobs

import scenario


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return scenario.write_tables(spark, str(tmp_path_factory.mktemp("stream")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_conform_equals_batch_and_survives_a_restart(spark, tables):
    want = rows(conforming.conform_orders(spark, tables))
    assert rows(jobs.stream_conform_orders(spark, tables)) == want
    assert rows(jobs.stream_conform_orders(spark, tables, stop_at=1)) == want


def test_stream_upsert_equals_state(spark, tables):
    assert rows(jobs.stream_upsert_orders(spark, tables)) == rows(state.silver_orders(spark, tables))


def test_daily_revenue_counts_each_order_once(spark, tables):
    out = {str(r.day): (r.orders, str(r.revenue), r.dropped_rows) for r in jobs.stream_daily_revenue(spark, tables).collect()}
    assert out == {"2025-03-05": (1, "37.50", 0), "2025-03-20": (1, "20.00", 0), "2025-04-10": (1, "14.50", 0)}


def test_a_batch_writes_only_its_own_rows_and_the_state_stays_whole(spark, tables, scratch):
    feed = common.feeds(spark, tables)["orders"]
    orders = jobs.StreamState(spark, scratch, "orders")
    for seq, batch in enumerate(("b1", "b2"), 1):
        orders.apply(feed.filter(F.col("batch_id") == batch), batch, seq)
    assert spark.read.parquet(f"{scratch}/orders/batch=b2").count() == 1
    assert sorted(r.order_id for r in orders.current().collect()) == ["R100", "R101", "R103"]


def test_a_micro_batch_is_read_once(spark, tables, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    feed = common.feeds(spark, tables)["orders"]
    jobs.conform_sink(scratch)(feed.mapInArrow(counted, feed.schema), 0)
    assert read.value == len(scenario.ORDERS)


def test_open_versions_are_not_sent_to_the_driver(spark, tables):
    customers = state.silver_customers(spark, tables)
    versions = customers.withColumn("valid_from", F.col("updated_at"))
    plan = T.snapshot(versions, customers)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
