"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tabulon.catalog import all_queries
from tabulon.plans.dispatch.jobs import (
    write_tolerant_weekday_totals,
    write_weekday_totals,
)
from tabulon.plans.employees.jobs import write_high_salaries
from tabulon.plans.matrices.jobs import write_matrix_sum
from tabulon.plans.movies.jobs import write_genre_counts
from tabulon.plans.text_job import replay
from tabulon.session import BROADCAST_ROWS, MAX_ROWS_PER_TASK
from tabulon.sources.layouts import DISPATCH
from tabulon.sources.records import filter_valid_records, parse_lines
from tabulon.sources.tables import load_table
from tests.support import get_executed_plan, rows_of, settings, write_tables


@pytest.fixture
def plan(spark, sample_tables):
    return lambda name: get_executed_plan(all_queries()[name](spark, sample_tables))


@pytest.mark.parametrize(
    ("job", "table", "shuffles"),
    [
        (write_high_salaries, "employee_lines", []),
        (write_tolerant_weekday_totals, "dispatch_lines", ["hash"]),
        (write_genre_counts, "film_lines", ["hash", "range"]),
        (write_weekday_totals, "dispatch_lines", ["hash", "range"]),
        (write_matrix_sum, "matrix_lines", ["hash", "range"]),
    ],
)
def test_job_scans_input_once_and_stages_only_results_and_quarantined_lines(
    spark, sample_tables, writes, job, table, shuffles
):
    replay(spark, sample_tables, table, job)
    _, staged, quarantine, output = writes
    plans = "".join(write.plan for write in writes)
    assert (
        re.findall(r"Exchange (\w+)partitioning", plans) == shuffles
        and plans.count("FileScan text") == 1
    )
    n_staged, n_bad, n_out = (
        spark.read.load(w.path, w.file_format).count()
        for w in (staged, quarantine, output)
    )
    assert n_staged <= n_bad + n_out + 1


def test_salary_ranking_sorts_once(spark, sample_tables, writes):
    all_queries()["salary_ranking"](spark, sample_tables)
    assert "".join(write.plan for write in writes).count("rangepartitioning") == 1


def test_product_lookup_joins_once(spark, sample_tables, writes):
    result = all_queries()["product_lookup_job"](spark, sample_tables)
    assert sum("Join" in write.plan for write in writes) == 1 and "Join" not in writes[
        -1
    ].plan + get_executed_plan(result)


def test_parser_splits_each_line_and_validates_each_field_once(spark, sample_tables):
    plan_text = get_executed_plan(
        filter_valid_records(
            parse_lines(load_table(spark, sample_tables, "dispatch_lines"), DISPATCH)
        )
    )
    assert (plan_text.count("split("), plan_text.count("RLIKE")) == (1, 3)


@pytest.mark.parametrize(
    "name",
    [
        "top_movies_per_genre",
        "top_videos_per_category",
        "top_earners_per_department",
        "approx_category_means",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(matrix_name,tall)" in plan("matrix_gram")
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan(
        "top_movies_per_genre"
    )


def test_broadcast_matrix_product_aggregates_without_shuffle(plan):
    assert "Exchange" not in plan("matrix_dense_product").split("BroadcastHashJoin")[0]


def test_small_right_matrix_is_aggregated_once(plan):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(i#\w+, j#",
                plan("matrix_product_row_top_k"),
            )
        )
        == 2
    )


def test_large_sparse_product_aggregates_and_ranks_with_one_shuffle(spark, tmp_path):
    a = [("a", i, i, 1) for i in range(5)]
    b = [("b", i, 1000 * n, n % 3) for i in range(5) for n in range(6)]
    with settings(spark, {BROADCAST_ROWS: 0}):
        result = all_queries()["matrix_product_row_top_k"](
            spark, write_tables(tmp_path, matrix_cells=a + b)
        )
        assert get_executed_plan(result).split("Join")[0].count("Exchange") == 1
        top_cells = [(1, 2000, 2), (2, 5000, 2), (3, 1000, 1)]
        assert rows_of(result) == [(i, *cell) for i in range(5) for cell in top_cells]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["a", "b"])
def test_product_top_k_is_empty_when_one_matrix_is_missing(spark, tmp_path, name):
    tables = write_tables(tmp_path, matrix_cells=[(name, 0, 0, 1), (name, 0, 1000, 1)])
    assert rows_of(all_queries()["matrix_product_row_top_k"](spark, tables)) == []


@pytest.mark.usefixtures("as_if_large")
def test_large_dense_matrix_is_shuffled_in_blocks(plan):
    assert "collect_list" in plan("matrix_sparse_dense_product")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["user_favourite_genre", "product_prices_by_description", "matrix_triangle_counts"],
)
def test_large_tables_are_not_broadcast(plan, name):
    assert "BroadcastExchange" not in plan(name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["orphan_ratings", "genre_monthly_ratings"])
def test_ratings_are_aggregated_before_joining_movies(plan, name):
    ratings_subplan = plan(name).split("Join", 1)[1].split("ratings.parquet")[0]
    assert "partial_" in ratings_subplan


@pytest.mark.parametrize("n_users", [1000, 4000])
def test_favourite_genre_partition_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, n_users
):
    movies = [(1, "One", "Drama|War"), (2, "Two", "War")]
    ratings = [
        (user, movie, float(movie), None, None)
        for movie in (1, 2)
        for user in range(n_users)
    ]
    with settings(spark, {MAX_ROWS_PER_TASK: 200}):
        result = all_queries()["user_favourite_genre"](
            spark, write_tables(tmp_path, movies=movies, ratings=ratings)
        )
        assert rows_of(result) == [(user, "War", 2, 1.5, 2) for user in range(n_users)]
        assert (
            result.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
            .max()
            < 150
        )
