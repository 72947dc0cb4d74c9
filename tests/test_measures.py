"""Tests for metrics collected during writes and for array summation."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerloom.functions import arrays, joins
from offerloom.functions.lineage import materialize
from offerloom.functions.measures import conditional_counts, write_with_metrics
from tests.support import recorded_plans, session_settings


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(
    ("condition", "expected"), [("true", (100, 34, 99)), ("false", (0, 0, None))]
)
def test_metrics_match_written_rows(spark, condition, expected):
    df = spark.range(1000).selectExpr("id % 100 AS id").distinct().where(condition)
    written_df, metrics = write_with_metrics(
        df, **conditional_counts({"n_thirds": "id % 3 = 0"}), highest=F.max("id")
    )
    assert metrics == dict(zip(("n_rows", "n_thirds", "highest"), expected))
    assert written_df.count() == metrics["n_rows"]


def test_lookup_table_is_written_and_sized_in_single_job(spark):
    df = spark.range(10)
    assert count_jobs(spark, lambda: joins.lookup_table(df)) == 1
    assert count_jobs(spark, lambda: joins.broadcast_if_small(materialize(df))) > 1


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(10 * 77, True), (10 * 77 - 1, False)]
)
def test_lookup_size_estimate_includes_strings_and_arrays(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = joins.lookup_table(
        spark.range(10).selectExpr("id", "'éée' AS name", "sequence(1L, 3L) AS numbers")
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans() as plans:
        spark.range(100).join(lookup_df, "id").toArrow()
    assert bool(plans.matching("Broadcast")) == is_broadcast


@pytest.mark.parametrize("collect_bytes", [0, 1 << 20])
def test_array_sum_supports_direct_and_tree_aggregation(
    spark, monkeypatch, collect_bytes
):
    monkeypatch.setattr(arrays, "COLLECT_BYTES", collect_bytes)
    monkeypatch.setattr(arrays, "FAN_IN", 3)

    def sum_powers(batch):
        return np.power.outer(batch["id"].to_numpy(), [[0, 1], [2, 3]]).sum(axis=0)

    df = spark.range(0, 10, numPartitions=11)
    assert arrays.array_sum(df, sum_powers, (2, 2)).tolist() == [[10, 45], [285, 2025]]
    assert not arrays.array_sum(df.where("false"), sum_powers, (2, 2)).any()
