"""Tests that skew-safe joins and windows match native Spark results and distribute hot keys."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom import scaling
from starloom.scaling import ordering
from starloom.scaling.scratch import get_checkpoint_dir
from tests.helpers import (
    to_multiset,
    frame,
    collect_metric,
    physical_plan,
    collect_rows,
    settings,
    watching_writes,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and some keys are null."""
    return spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id * 7919 % 20011 AS seq",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 101 > 0 THEN 'k' || id % 500 END AS key",
        "nullif(id % 7, 0) AS amount",
        "if(id % 9001 = 2, id, NULL) AS rare",
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_matches_native_join(spark, any_size, skewed, how, nulls_match):
    labels = [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)]
    lookup_df = frame(spark, {"key": "string", "label": "int"}, labels)
    key_condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = skewed.join(
        lookup_df.toDF("other", "label"), key_condition & F.expr("label < amount"), how
    )

    actual_df = scaling.lookup(
        skewed, lookup_df, ["key"], how, where="label < amount", nulls_match=nulls_match
    )

    assert collect_rows(actual_df) == collect_rows(expected_df.drop("other"))


def test_lookup_distributes_hot_key_with_identical_rows(spark, large, skewed):
    keys_df = skewed.select("key")
    lookup_df = keys_df.distinct().withColumn("label", F.length("key"))
    joined_df = scaling.lookup(keys_df, lookup_df, ["key"])
    assert "Broadcast" not in physical_plan(joined_df)
    assert largest_partition_fraction(keys_df.join(lookup_df, "key")) > 0.5
    assert largest_partition_fraction(joined_df) < 0.33


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bounded_lookup_matches_native_join_without_shuffling_hot_keys(
    spark, large, skewed, how
):
    df = skewed.withColumn("key", F.expr("if(seq % 4 = 0, NULL, key)"))
    labels = [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)]
    lookup_df = frame(spark, {"key": "string", "label": "int"}, labels)
    expected_df = df.join(
        lookup_df.toDF("other", "label"), F.expr("key = other AND label < amount"), how
    )
    actual_df = scaling.bounded_lookup(
        df, lookup_df, ["key"], how, where="label < amount"
    )
    assert collect_rows(actual_df) == collect_rows(expected_df.drop("other"))
    assert collect_metric(actual_df, "shuffleRecordsWritten") < 8000


def test_lookup_with_small_input_prefilters_large_table_before_shuffle(spark):
    lookup_df = spark.range(100_000).withColumn("label", F.col("id") * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        joined_df = scaling.lookup(spark.range(-1, 2), lookup_df, ["id"], "left")
        assert "LeftSemi, BuildRight" in physical_plan(joined_df)
        assert collect_rows(joined_df) == to_multiset([(-1, None), (0, 0), (1, 2)])


def test_exploded_small_input_is_not_broadcast(spark):
    exploded_df = spark.range(10).selectExpr(
        "explode(sequence(id * 9000, id * 9000 + 8999)) AS id"
    )
    other_df = spark.range(100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert scaling.is_small(spark.range(10)) and not scaling.is_small(exploded_df)
        for join_sides in ((exploded_df, other_df), (other_df, exploded_df)):
            joined_df = scaling.lookup(*join_sides, ["id"])
            assert (
                "Broadcast" not in physical_plan(joined_df)
                and joined_df.count() == 90_000
            )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = scaling.KeyFilter(spark.range(0, 30_000, 10), ["id"])
    df = spark.range(30_000).selectExpr("int(id) AS id")
    candidates_df = key_filter.possible(df)
    assert (
        candidates_df.filter("id % 10 = 0").count() == 3000
        and candidates_df.count() < 3150
    )
    assert collect_rows(candidates_df.union(key_filter.absent(df))) == collect_rows(df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_lookup_matches_native_join_with_minimal_shuffle(
    spark, large, skewed, how
):
    df = skewed.withColumn("seq", F.expr("nullif(seq, 7)"))
    lookup_df = frame(
        spark, {"seq": "bigint", "label": "int"}, [(None, 1), (5, 2), (5, 3), (-1, 4)]
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"), F.expr("seq <=> other"), how
    ).drop("other")
    actual_df = scaling.sparse_lookup(df, lookup_df, ["seq"], how)
    assert collect_rows(actual_df) == collect_rows(expected_df)
    assert collect_metric(actual_df, "shuffleRecordsWritten") < 100


@pytest.mark.parametrize("count", [0, 3000])
def test_running_totals_shuffle_at_most_once_with_mixed_key_types(spark, large, count):
    df = spark.range(count).selectExpr(
        "if(id % 3 = 0, NULL, 'é\"' || id % 2) AS name",
        "timestampadd(MICROSECOND, id % 7, timestamp_ntz'2024-03-10 02:30:00') AS moment",
        "cast(id % 5 / 4 AS decimal(10,2)) AS price",
        "array(id % 11, id) AS path",
    )
    with watching_writes(physical_plan) as plans:
        totals_df = scaling.running_totals(df, df.columns, total=F.lit(1))
    row_number = F.row_number().over(Window.orderBy(*df.columns))
    assert (
        totals_df.orderBy("total").collect()
        == df.withColumn("total", row_number).collect()
    )
    (plan,) = plans
    assert plan.count("Exchange") <= 1 and "from_json" not in plan
    if count:
        run_sizes_df = df.groupBy(ordering._run_number(df, df.columns)).count()
        assert run_sizes_df.agg(F.max("count")).first()[0] < count / 4


def test_row_numbers_and_running_totals_match_global_window(any_size, skewed):
    global_window = Window.orderBy("key", "seq")
    amount = F.zeroifnull("amount")
    numbered_df = scaling.number_rows(skewed, ["key", "seq"], "n")
    totals_df = scaling.running_totals(skewed, ["key", "seq"], total=amount)
    assert "SinglePartition" not in physical_plan(numbered_df) + physical_plan(
        totals_df
    )
    assert collect_rows(numbered_df) == collect_rows(
        skewed.withColumn("n", F.row_number().over(global_window))
    )
    assert collect_rows(totals_df) == collect_rows(
        skewed.withColumn("t", F.sum(amount).over(global_window))
    )


def test_number_rows_handles_empty_input(spark):
    assert scaling.number_rows(spark.range(0), ["id"], "n").collect() == []


def test_walk_groups_matches_partitioned_window(any_size, skewed):
    group_window = Window.partitionBy("key").orderBy("seq")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.row_number().over(group_window),
        F.last("amount", ignorenulls=True).over(preceding_window),
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.lead("amount").over(group_window),
    )
    actual_df = scaling.walk_groups(
        skewed,
        ["key"],
        ["seq"],
        position="place",
        previous={"amount_before": "amount", "rare_before": "rare"},
        following={"amount_after": "amount"},
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_walk_groups_splits_hot_key_across_partitions(spark, large, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = scaling.walk_groups(skewed, ["key"], ["seq"], position="place")
        assert largest_partition_fraction(numbered_df.filter("place > 0")) < 0.3


@pytest.mark.parametrize("page_size", [4, 64])
def test_asof_join_matches_brute_force_search(spark, any_size, page_size):
    rng = Random(0)
    versions = [(rng.choice("aaaaab"), rng.randrange(5, 40), n) for n in range(60)]
    versions += [("c", 10, 60)]
    probes = [(key, as_of) for key in ["a", "b", "c", "d", None] for as_of in range(45)]

    def get_effective_version(key, as_of):
        candidates = [
            (start, n)
            for version_key, start, n in versions
            if version_key == key and start <= as_of
        ]
        return max(candidates, default=(None, None))

    versions_df = frame(spark, {"key": "string", "since": "int", "n": "int"}, versions)
    history = scaling.History(
        versions_df, "key", "since", tiebreak="n", page_size=page_size
    )
    joined_df = history.join(
        frame(spark, {"key": "string", "moment": "int"}, probes), at="moment"
    )
    assert collect_rows(joined_df) == to_multiset(
        (*probe, *get_effective_version(*probe)) for probe in probes
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scaling.materialize(spark.range(3))
    (scratch_dir,) = Path(get_checkpoint_dir(spark)).glob("starloom-*")
    initial_paths = set(scratch_dir.iterdir())
    with scaling.scratch_scope(spark):
        (scoped_df,) = scaling.together(
            spark, lambda: scaling.materialize(spark.range(2))
        )
        assert scoped_df.count() == 2
        assert set(scratch_dir.iterdir()) > initial_paths
    assert set(scratch_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=local_context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_concurrent_step_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        scaling.together(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
