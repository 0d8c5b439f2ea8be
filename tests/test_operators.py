"""Test relational operators against brute force, and under skew where one key holds a third of the rows."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, desc, spark_partition_id

from tabulon.operators.aggregates import (
    count_by,
    max_row_by,
    mean_by,
    product_by,
    sum_by,
)
from tabulon.operators.estimates import find_frequent_keys, sample_per_group
from tabulon.operators.joins import lookup_join, mean_per_item
from tabulon.operators.ordered import median_by, add_row_number_by, rank_all
from tabulon.operators.ranking import top_k, top_k_by_mean, top_k_per_group
from tabulon.operators.rows import (
    filter_at_least,
    explode_tags,
    filter_by_tag,
    union_all,
)
from tabulon.operators.skew import find_hot_keys, pinned, skew_join, tiled_join
from tests.support import (
    create_df,
    get_executed_plan,
    rows_of,
    settings,
    count_shuffle_records,
)

NAN = float("nan")


def largest_partition_fraction(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            df.select(spark_partition_id()).toArrow().column(0).to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def uneven(spark):
    """Yield a skewed, single-column DataFrame of 30,000 rows, a third of which have key 0."""
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield spark.range(0, 30_000, 1, 40).selectExpr(
            "if(id % 3 = 0, 0, id % 1000) AS key"
        )


def test_row_operators(spark):
    df = create_df(
        spark,
        [(1, ["a", "a"]), (2, ["Dark a"]), (3, []), (None, None)],
        "n long, tags array<string>",
    )
    assert rows_of(filter_at_least(df, "n", 2).select("n")) == [(2,), (3,)]
    assert rows_of(filter_by_tag(df, "tags", "a").select("n")) == [(1,)]
    assert rows_of(count_by(explode_tags(df, "tags"), ["tag"])) == [
        ("Dark a", 1),
        ("a", 2),
    ]
    assert rows_of(union_all(df, df.select("tags", "n")).agg(F.sum("n"))) == [(12,)]


def test_aggregates_treat_null_key_as_group(spark):
    df = create_df(
        spark,
        [("a", 1, 9), ("a", 4, None), (None, None, 2), (None, 2, 1)],
        "key string, x long, y long",
    )
    assert rows_of(sum_by(df, ["key"], ["x", "y"])) == [(None, 2, 3), ("a", 5, 9)]
    assert rows_of(mean_by(df, ["key"], "x")) == [(None, 1, 2.0), ("a", 2, 2.5)]
    assert rows_of(max_row_by(df, ["key"], ["x"])) == [(None, 2, 1), ("a", 4, None)]


def test_products_are_exact_or_null_on_overflow(spark):
    groups = {
        None: [3, -4],
        "beyond doubles": [3] * 39,
        "smallest": [2] * 62 + [-2],
        "one too large": [2] * 63,
        "turns back": [-(2**63), -1, -1],
        "late zero": [10**18] * 500 + [0],
        "signs only": [-1] * 1001,
        "many": [-2, 2] * 100,
    }
    df = create_df(
        spark,
        [(key, v) for key, factors in groups.items() for v in [*factors, None]],
        "key string, v long",
    )
    products = {key: math.prod(factors) for key, factors in groups.items()}
    expected = {
        (key, len(groups[key]), p if -(2**63) <= p < 2**63 else None)
        for key, p in products.items()
    }
    assert set(rows_of(product_by(df, ["key"], "v"))) == expected


def test_lookup_joins_preserve_row_count(spark):
    facts = create_df(
        spark,
        [("1", 2.0), ("1", 4.0), ("01", 1.0), (None, 5.0)],
        "key string, x double",
    )
    items = create_df(
        spark,
        [("1", "a"), ("1", "b"), ("2", "c"), (None, "d")],
        "key string, name string",
    )
    expected = [(None, 5.0, "?"), ("01", 1.0, "?"), ("1", 2.0, "b"), ("1", 4.0, "b")]
    assert rows_of(lookup_join(facts, items, "key", "name", default="?")) == expected
    assert rows_of(mean_per_item(items, facts, "key", "x")) == [("1", "b", 2, 3.0)]


def test_top_k(spark):
    rows = [
        ("a", 5.0),
        ("a", 5.0),
        ("c", 4.0),
        ("b", 4.0),
        ("d", NAN),
        ("e", None),
        ("f", 1.0),
    ]
    df = create_df(spark, rows, "name string, score double")

    def get_ranked_names(k, **options):
        return [
            (row.place, row.name)
            for row in top_k(df, "score", k, ["name"], **options).collect()
        ]

    assert get_ranked_names(3) == [(1, "a"), (2, "a"), (3, "b")]
    assert get_ranked_names(2, distinct=True) == [(1, "a"), (2, "b")]
    assert get_ranked_names(3, distinct=True, ascending_output=True) == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]
    assert len(get_ranked_names(100)) == 5
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(df, "score", 3))


def test_distinct_top_k_shuffles_about_k_rows_per_task_with_duplicate_top_values(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr("if(id % 3 = 0, 99999, id) AS salary")
    top_salaries = top_k(df, "salary", 3, distinct=True)
    assert count_shuffle_records(top_salaries) <= 4 * 4 * 3
    assert rows_of(top_salaries) == [(1, 99_999), (2, 29_999), (3, 29_998)]


def test_top_k_by_mean_treats_floating_point_error_as_tie(spark):
    df = create_df(spark, [("b", 0.1), ("b", 0.2), ("a", 0.15)], "key string, x double")
    assert top_k_by_mean(df, ["key"], "x", 1).first().key == "a"


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group(spark, k):
    df = spark.range(0, 4000, 1, 3).selectExpr("id < 100 AS small", "id")
    expected = [
        (small, max_id - n, n + 1)
        for small, max_id in [(True, 99), (False, 3999)]
        for n in range(min(k, max_id + 1))
    ]
    assert rows_of(top_k_per_group(df, ["small"], [desc("id")], k)) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_rank_all_handles_ties_across_partitions(spark):
    scores = random.Random(1).choices([None, 1, 2, 5, 5, 5, 5, 8, 9], k=300)
    ranked = rank_all(
        create_df(spark, list(enumerate(scores)), "id long, score long"),
        "score",
        ["id"],
    )
    order = sorted((-score, n) for n, score in enumerate(scores) if score is not None)
    expected = [
        (n, -s, row_num, 1 + sum(o < s for o, _ in order), len(order))
        for row_num, (s, n) in enumerate(order, 1)
    ]
    assert rows_of(ranked) == sorted(expected)
    assert len(ranked.inputFiles()) > 4 and "SinglePartition" not in get_executed_plan(
        ranked
    )


@pytest.mark.parametrize("large", [False, True])
def test_medians(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(2 * size) for _ in range(size)]
        for size in (1, 2, 3, 4, 7, 400, 401)
    }
    df = create_df(
        spark,
        [(key, v) for key, values in groups.items() for v in [*values, None]],
        "key long, v long",
    )
    assert rows_of(median_by(df, "key", "v")) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_row_numbers_per_key_are_consecutive_across_partitions(spark, as_if_large):
    sizes = {1: 1, 2: 400, 3: 2, 4: 90}
    rows = [(key, -n) for key, size in sizes.items() for n in range(size)]
    numbered_df = add_row_number_by(
        create_df(spark, [*rows, (None, 0)], "key long, v long"), "key", "v"
    )
    assert rows_of(numbered_df) == sorted(
        (key, v, sizes[key] - 1 + v) for key, v in rows
    )


def test_hot_keys_must_meet_both_fraction_and_row_count_thresholds(spark, uneven):
    assert not find_hot_keys(uneven, "key")
    large_df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert find_hot_keys(large_df, "key").values == (0,)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id DIV 2, 7) AS key", "id AS other")
    assert set(find_hot_keys(skewed_df, "key").values) == {0, -1, None}
    assert rows_of(skew_join(skewed_df, lookup_df, "key", how)) == rows_of(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, uneven):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_fraction(uneven.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_fraction(skew_join(uneven, lookup_df, "key")) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_salting_is_deterministic_after_shuffle_file_loss(spark, uneven):
    joined = skew_join(uneven, spark.range(1000).toDF("key"), "key").withColumn(
        "task", spark_partition_id()
    )
    before = rows_of(joined)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_of(joined) == before


@pytest.mark.usefixtures("as_if_large")
def test_pinned_rows_are_evenly_partitioned_and_not_reshuffled(spark, uneven):
    with pinned(uneven, "key") as join:
        joined = join(spark.range(1000).toDF("key"))
        assert joined.count() == 30_000 and largest_partition_fraction(joined) < 0.1
        assert "Exchange" not in get_executed_plan(joined).split("InMemoryTableScan")[0]


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_matches_regular_join_and_distributes_hot_key(spark):
    left = spark.range(900).selectExpr("if(id % 3 = 0, 0, id % 200) AS key", "id AS a")
    right = spark.range(600).selectExpr("if(id % 3 = 0, 0, id % 300) AS key", "id AS b")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = tiled_join(left, right, "key")
        assert rows_of(joined) == rows_of(left.join(right, "key"))
        assert largest_partition_fraction(joined) < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_splits_unmatched_hot_key(spark, uneven):
    joined = tiled_join(uneven.filter("key < 2"), spark.range(5, 10).toDF("key"), "key")
    assert "_left_part" in get_executed_plan(joined) and joined.isEmpty()


def test_frequent_keys_are_found_among_many_rare_keys(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "if(id < 200, -1, if(id > 19800, -2, id)) AS key"
    )
    assert rows_of(find_frequent_keys(df, "key", share=0.01)) == [(-1, 200, 20_000)]


def test_sample_per_group_is_uniform_and_respects_sample_size(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr("id < 30 AS small", "id")
    sample_stats = (
        sample_per_group(df, ["small"], 500, seed=3)
        .groupBy("small")
        .agg(count_distinct("id"), avg("id"))
    )
    (_, n_large, mean), (_, n_small, _) = rows_of(sample_stats)
    assert (n_large, n_small) == (500, 30) and abs(mean - 10_000) < 1000
