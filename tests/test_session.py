"""Tests that the library respects the Spark session's configuration."""

from types import SimpleNamespace

import pytest

from airledger.operators.joins import fits_broadcast, lookup_join
from airledger.session import (
    apply_defaults,
    run_concurrently,
    get_shared_folder,
    ensure_parallelism,
)
from tests.support import get_physical_plan, session_settings


def test_defaults_do_not_override_explicit_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    try:
        assert apply_defaults(spark, {configured_key: "3", unset_key: "32m"}) == [
            unset_key
        ]
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "32m",
        )
    finally:
        spark.conf.unset(unset_key)


def test_fits_broadcast_checks_row_count_and_string_size(spark):
    assert fits_broadcast(spark.range(1000).selectExpr("id", "string(id) AS name"))
    assert not fits_broadcast(spark.range(10**12))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("repeat(string(id), 20000) AS url")
    )


def test_lookup_join_does_not_broadcast_when_disabled(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "Broadcast" in get_physical_plan(lookup_join(df, lookup_df, ["id"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup_df, ["id"]))


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        2 * ensure_parallelism(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions()
        >= cores
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(0, 100, 1, cores), "id")
    )


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: context.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=context, conf=settings)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
