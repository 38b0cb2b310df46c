"""Tests for joins on skewed keys."""

from __future__ import annotations

from collections import Counter

import pytest

from barsignals import runtime
from barsignals.operators.skew import join_skewed
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def sides(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/3 null keys) and a lookup table with missing and duplicate keys."""
    session = spark.newSession()
    session.conf.set(runtime.SMALL_INPUT_ROWS_CONF, 0)
    session.conf.set(runtime.MIN_TASK_ROWS_CONF, 100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(9000).selectExpr(
        "CASE WHEN id < 3000 THEN 4000 WHEN id < 6000 THEN id END AS key", "id"
    )
    return skewed_df, session.range(3500, 5000).selectExpr(
        "id - id % 2 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_regular_join(sides, how):
    skewed_df, lookup_df = sides
    assert_same_rows(
        join_skewed(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_tasks(sides):
    skewed_df, lookup_df = sides
    joined_df = join_skewed(
        skewed_df, lookup_df.groupBy("key").count(), ["key"], "left", large=True
    )
    rows_per_task = Counter(
        row.task
        for row in joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert max(rows_per_task.values()) < 9000 / 4
