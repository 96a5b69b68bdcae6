"""Reading tables that a job keeps between runs."""

import os

import pytest

from histlake import session


def test_a_missing_table_is_none_and_an_unreadable_one_fails(spark, scratch):
    assert session.stored(spark, f"{scratch}/state") is None
    os.makedirs(f"{scratch}/state")
    # Made-up damage: text where a Parquet file should be.
    with open(f"{scratch}/state/part-0.parquet", "w") as f:
        f.write("no table at all")
    with pytest.raises(Exception):
        session.stored(spark, f"{scratch}/state").collect()
