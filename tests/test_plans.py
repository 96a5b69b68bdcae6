"""Physical plans have the shape the jobs are designed for."""

import os
import re

import pytest

from histlake.plans import conforming, gold


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_no_nested_loop_or_cartesian_join(spark, folder):
    text = plan(gold.fact_orders(spark, folder))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_conforming_shuffles_only_on_the_key(spark, folder):
    df = conforming.conform_orders(spark, folder)
    df.collect()
    keys = [k.split("#")[0] for k in re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan(df))]
    assert set(keys) <= {"order_id", "batch_id"}, keys
    # The conflicting-batch set is the only thing grouped by batch, and it is broadcast.
    assert "BroadcastExchange" in plan(df)


def test_gold_reads_the_persisted_keyed_rows(spark, folder):
    df = gold.revenue_by_city(spark, folder)
    df.collect()
    assert "InMemoryTableScan" in plan(df)


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(conforming.approx_hot_customers(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"batch_id:string", "customer_id:string"} for s in schemas), schemas
