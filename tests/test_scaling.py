"""Test scalability: bounded task sizes, scan pruning and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from linkscout.operators.ordering import top_k_per_group, with_global_rank
from linkscout.operators.ranking import with_labels
from linkscout.operators.skew import TILE_ROWS_CONF_KEY, with_join_hint, tiled_join
from linkscout.plans import evidence, inputs, relations, search, similarity
from linkscout.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import collect_sorted_rows, sample_dir, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("left_size", "right_size"), [(900, 900), (3, 90_000)])
def test_tiled_join_distributes_hot_key_across_partitions(spark, left_size, right_size):
    def make_skewed_df(num_rows: int, value_col: str) -> DataFrame:
        return spark.range(num_rows).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", f"id AS {value_col}"
        )

    left_df = make_skewed_df(left_size, "a")
    right_df = make_skewed_df(right_size, "b")
    with settings(spark, {TILE_ROWS_CONF_KEY: 2000}):
        joined_df = tiled_join(left_df, right_df, ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_non_broadcast_lookup_uses_aqe_skew_join(spark):
    links_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS node", "id"
    )
    labels_df = spark.range(60_000).selectExpr("string(id) AS code", "'x' AS label")
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, NO_BROADCASTS | low_thresholds):
        assert "skew=true" in get_executed_plan(
            with_labels(links_df, labels_df, label="node")
        )


def test_lookup_is_broadcast_only_within_row_limit(spark):
    df, lookup_df = spark.range(5), spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(with_join_hint(lookup_df, 100), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(with_join_hint(lookup_df, 10**9), "id")
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS parity", "id")
    plan = get_executed_plan(top_k_per_group(df, ["parity"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_global_ranks_are_gapless_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_rank(spark.range(0, 5000, 1, 5), [desc("id")])
    assert len(ranked_df.inputFiles()) > 1
    assert collect_sorted_rows(ranked_df) == [(n, 5000 - n) for n in range(5000)]


@pytest.mark.parametrize(
    "plan",
    [
        inputs.novel_pairs,
        evidence.dated_witness_validation,
        search.resolve_entity,
        similarity.novel_rerank_by_jaccard,
    ],
)
def test_core_plans_require_no_python_udf_cross_join_single_partition_or_broadcast(
    spark, plan, monkeypatch
):
    monkeypatch.setattr("linkscout.operators.skew.MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCASTS):
        executed_plan = get_executed_plan(plan(spark, sample_dir("sf0.001")))
    for forbidden_operator in (
        "EvalPython",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert forbidden_operator not in executed_plan


def test_aggregate_prunes_unused_columns(spark):
    plan = get_executed_plan(relations.pair_sum(spark, sample_dir("sf0.001")))
    assert (
        "ReadSchema: struct<first_code:string,second_code:string,cost:decimal(10,2)>"
        in plan
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    def get_table_dir(df: DataFrame) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
