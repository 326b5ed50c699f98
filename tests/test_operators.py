"""Test the generic operators against brute-force reference implementations on skewed inputs."""

import random
from itertools import accumulate, combinations, groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from filingmill.operators import joins, similarity
from filingmill.operators.layout import repartition_for_write
from filingmill.operators.sequences import (
    long_value_periods,
    add_running_offset,
    value_periods,
)
from filingmill.session import settings
from filingmill.sources.frames import local_frame
from filingmill.storage.scratch import materialize, materialized, shared_root
from tests.support import row_multiset


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in eight partitions. A third are duplicates with hot key 0; some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id"))
    return spark.range(6000, numPartitions=8).select(key.alias("key"))


def get_largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = materialize(
        spark.range(0, 6000, 4).select(
            F.col("id").alias("key"), (-F.col("id")).alias("value")
        )
    )
    assert row_multiset(
        joins.lookup_join(skewed, lookup_df, ["key"], how)
    ) == row_multiset(skewed.join(lookup_df, "key", how))


def test_salted_lookup_join_reduces_skew(spark, skewed, as_if_large):
    lookup_df = materialize(spark.range(6000).toDF("key"))
    assert get_largest_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        get_largest_partition_share(joins.lookup_join(skewed, lookup_df, ["key"]))
        < 1 / 4
    )


def test_broadcast_requires_known_size_within_threshold(spark, monkeypatch):
    materialized_df = materialize(spark.range(10_000))
    assert joins.fits_broadcast(materialized_df)
    assert not joins.fits_broadcast(spark.range(1))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert not joins.fits_broadcast(materialized_df)


def test_tiled_join_reduces_skew_and_matches_plain_join(spark):
    df = spark.range(120).select(F.greatest(F.col("id") - 100, F.lit(0)), "id")
    left = df.toDF("key", "a")
    right = df.toDF("key", "b")
    joined_df = joins.tiled_join(
        left, right, ["key"], F.when(F.col("key") == 0, 8).otherwise(1)
    )
    assert row_multiset(joined_df) == row_multiset(left.join(right, "key"))
    assert get_largest_partition_share(joined_df) < 1 / 4


def test_repartition_for_write_balances_partitions_and_skips_clustered_input(spark):
    n_tasks = 50
    df = spark.range(40_000, numPartitions=n_tasks)
    clustered_df = df.withColumn("day", F.floor(F.col("id") / 400))
    assert repartition_for_write(clustered_df, "day") is clustered_df

    unclustered_df = df.select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100).alias("day")
    )
    result_df = repartition_for_write(unclustered_df, "day")
    assert row_multiset(result_df) == row_multiset(unclustered_df)
    assert (
        result_df.select("day", F.spark_partition_id()).distinct().count()
        < 100 + result_df.rdd.getNumPartitions()
    )
    assert get_largest_partition_share(result_df) < 2 / n_tasks
    assert (
        "rangepartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("bucket_bits", [(), (2,), (3, 4)])
def test_running_offsets(spark, bucket_bits):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice("aab"), order, rng.randrange(5))
        for order in rng.sample(range(-900, 900), 300)
    )
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        group = list(group)
        expected += [
            (*row, total - row[2])
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    offsets_df = add_running_offset(
        local_frame(spark, rows, "g string, o bigint, n bigint"),
        "g",
        "o",
        "n",
        bucket_bits,
    )
    assert sorted(offsets_df.select("g", "o", "n", "offset").collect()) == expected


@pytest.mark.parametrize("periods_of", [value_periods, long_value_periods])
@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.5])
def test_value_periods_are_correct_across_partition_boundaries(
    spark, as_if_large, periods_of, change_rate
):
    rng = random.Random(2)
    rows, expected = [], []
    for key, length in (("hot", 600), ("warm", 40), ("single", 1)):
        values = ["x"]
        while len(values) < length:
            values.append(
                rng.choice(["x", "y", None])
                if rng.random() < change_rate
                else values[-1]
            )
        history = list(enumerate(values))
        rows += [(key, *event) for event in history]
        starts = [
            next(events) for _, events in groupby(history, lambda event: event[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, n, value, time, end)
            for n, ((time, value), end) in enumerate(zip(starts, ends), 1)
        ]
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        periods = periods_of(
            local_frame(spark, rows, "k string, t bigint, v string"), ["k"], "t", ["v"]
        ).collect()
    assert sorted(periods) == sorted(expected)


@pytest.mark.parametrize(
    ("threshold", "hot_triple_sets"),
    [(0.8, 2000), (0.8, 3), (0.6, 2000), (2 / 3, 2000), (1.0, 2000)],
)
def test_similarity_join_finds_all_pairs(
    spark, monkeypatch, threshold, hot_triple_sets
):
    monkeypatch.setattr(similarity, "HOT_TRIPLE_SETS", hot_triple_sets)
    rng = random.Random(3)
    sets = []
    for size in (1, 2, 3, 4, 5, 9, 10, 20, 30, 33, 36, 40, 62, 66, 80, 130, 260):
        base_tokens = rng.sample(range(400), size)
        for _ in range(14):
            n_removed, n_added = (rng.randint(0, size // 5 + 1) for _ in range(2))
            sets.append(
                {
                    *rng.sample(base_tokens, max(size - n_removed, 1)),
                    *rng.sample(range(400), n_added),
                }
            )
    scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    expected = sorted(
        (*pair, score) for pair, score in scores.items() if score >= threshold
    )
    items_df = local_frame(
        spark, list(enumerate(map(list, sets))), "item bigint, tokens array<int>"
    )
    assert expected
    assert (
        sorted(similarity.find_similar_pairs(items_df, threshold).collect()) == expected
    )


def test_materialized_files_are_written_to_shared_root_and_cleaned_up(spark):
    with materialized(spark.range(5)) as materialized_df:
        files = [
            Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
        ]
        assert all(
            file.is_relative_to(shared_root(spark)) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
