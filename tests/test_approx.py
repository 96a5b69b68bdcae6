"""The approximate reports stay inside their stated error on the shared tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from histlake.plans import conforming, gold


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_customers_within_five_percent_and_exact_when_small(spark, folder):
    approx = {(r.month, r.customer_city_at_order): r.customers_approx for r in gold.approx_customers_by_city_month(spark, folder).collect()}
    fact = gold.fact_orders(spark, folder)
    exact = {
        (r.month, r.customer_city_at_order): r.n
        for r in fact.groupBy(F.date_format("ordered_at", "yyyy-MM").alias("month"), "customer_city_at_order")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_tolerance(spark, folder):
    fact = gold.fact_orders(spark, folder).filter(F.col("order_amount").isNotNull())
    amounts = {}
    for r in fact.select("customer_city_at_order", F.col("order_amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.customer_city_at_order, []).append(r.a)
    for r in gold.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r.customer_city_at_order])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9, (r.customer_city_at_order, q)


def test_hot_customers_bounds(spark, folder):
    got = {(r.batch_id, r.customer_id): (r.rows_approx, r.batch_rows) for r in conforming.approx_hot_customers(spark, folder).collect()}
    orders = spark.read.parquet(f"{folder}/order_feed.parquet").select("batch_id", F.trim("customer_id").alias("c"))
    orders = orders.filter(F.col("c").isNotNull() & (F.col("c") != ""))
    n = {r.batch_id: r.n for r in orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    c = {(r.batch_id, r.c): r.k for r in orders.groupBy("batch_id", "c").agg(F.count(F.lit(1)).alias("k")).collect()}
    for (b, cust), k in c.items():
        if k >= 0.01 * n[b]:
            assert (b, cust) in got
        if k < 0.005 * n[b]:
            assert (b, cust) not in got
    for (b, cust), (rows, total) in got.items():
        assert total == n[b] and abs(rows - c[(b, cust)]) <= 0.005 * n[b]
    assert all((b, "C0000000000") in got for b in n)
