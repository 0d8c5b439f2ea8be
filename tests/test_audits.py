"""Tests for the audit queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tabulon.plans.dispatch.reports import dispatch_repeated_reports
from tabulon.plans.employees.reports import employee_salary_conflicts
from tabulon.plans.movies import audits
from tabulon.plans.movies.audits import (
    genre_tag_variants,
    orphan_ratings,
    rating_arrival_delays,
)
from tabulon.plans.movies.reports import movie_rating_summary
from tabulon.plans.videos.reports import video_recrawl_changes
from tests.support import rows_of, count_shuffle_records, write_tables


@pytest.mark.parametrize("one_bucket", [False, True])
def test_orphan_ratings_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr(audits, "_MOVIE_BUCKETS", 1)
    early, late = date(2023, 1, 1), date(2023, 2, 1)
    movies = [
        (1, None, None),
        (2, "B", "War"),
        (2, "B", "War"),
        (None, "C", None),
        (9, "D", None),
    ]
    events = [
        (1, 1, early),
        (1, 2, early),
        (1, 3, early),
        (1, 3, early),
        (2, 3, late),
        (None, 4, late),
        (1, None, late),
    ]
    ratings = [(user, movie, None, None, day) for user, movie, day in events]
    result = orphan_ratings(
        spark, write_tables(tmp_path, movies=movies, ratings=ratings)
    )
    assert rows_of(result) == [
        (None, 1, 1, late, late),
        (3, 3, 2, early, late),
        (4, 1, 0, late, late),
    ]


def test_all_ratings_are_orphans_when_movies_table_is_empty(spark, tmp_path):
    day = date(2023, 1, 1)
    tables_dir = write_tables(
        tmp_path, ratings=[(1, movie, 3.0, None, day) for movie in range(20)]
    )
    assert rows_of(orphan_ratings(spark, tables_dir)) == [
        (movie, 1, 1, day, day) for movie in range(20)
    ]


@pytest.mark.parametrize("n_listed", [19, 20])
def test_ratings_with_matching_movie_are_not_shuffled(spark, tmp_path, n_listed):
    day = date(2023, 1, 1)
    ratings = [
        (user, movie, 3.0, None, day) for user in range(200) for movie in range(20)
    ]
    tables_dir = write_tables(
        tmp_path,
        movies=[(movie, "A", None) for movie in range(n_listed)],
        ratings=ratings,
    )
    assert rows_of(orphan_ratings(spark, tables_dir)) == [
        (movie, 200, 200, day, day) for movie in range(n_listed, 20)
    ]
    assert count_shuffle_records(orphan_ratings(spark, tables_dir)) < 200 * (
        20 - n_listed + 1
    )


def test_genre_tag_variants(spark, tmp_path):
    movies = [
        (1, "A", "War|Drama"),
        (2, "B", "War|war"),
        (3, "C", " War|Wars"),
        (4, "D", None),
    ]
    result = genre_tag_variants(spark, write_tables(tmp_path, movies=movies))
    assert rows_of(result) == [(" War", 1, "War", 2), ("war", 1, "War", 2)]


def test_rating_arrival_delays(spark, tmp_path):
    event_times = [
        datetime(2023, 3, 5, 23, 59),
        datetime(2023, 3, 5),
        datetime(2023, 3, 6),
        datetime(2023, 2, 26),
        None,
    ]
    ratings = [(1, 1, 4.0, rated_at, date(2023, 3, 5)) for rated_at in event_times]
    march = date(2023, 3, 1)
    result = rating_arrival_delays(spark, write_tables(tmp_path, ratings=ratings))
    assert rows_of(result) == [
        (march, -1, 1, 0.25),
        (march, 0, 2, 0.75),
        (march, 7, 1, 1.0),
    ]


def test_dispatch_repeated_reports(spark, tmp_path):
    reports = [
        ("R", 2, 10),
        ("R", 2, 10),
        ("R", 2, 10),
        ("R", 9, 10),
        ("R", 2, 7),
        ("R", 3, 10),
        ("S", 2, 10),
    ]
    dispatch = [
        (region, date(2023, 1, day), 1, trips, date(2023, 2, 1))
        for region, day, trips in reports
    ]
    result = dispatch_repeated_reports(spark, write_tables(tmp_path, dispatch=dispatch))
    assert rows_of(result) == [("R", "MON", 5, 2, 47, 20)]


def test_employee_salary_conflicts(spark, tmp_path):
    salaries = [
        (1, 3_499_999),
        (1, 3_500_000),
        (1, None),
        (2, 5),
        (2, 6),
        (2, 6),
        (3, 9),
        (3, 9),
    ]
    employees = [(emp_id, "D", salary, "") for emp_id, salary in salaries]
    result = employee_salary_conflicts(
        spark, write_tables(tmp_path, employees=employees)
    )
    assert rows_of(result) == [(1, 2, 3_499_999, 3_500_000, True), (2, 3, 5, 6, False)]


def test_video_recrawl_changes(spark, tmp_path):
    crawls = [
        ("a", 10, 100, 4.0),
        ("a", 12, 999, 1.0),
        ("a", 14, 120, 3.0),
        ("a", 14, 200, 3.5),
        ("b", 5, 1, 2.0),
    ]
    videos = [
        (video, "u", age, "c", 60, views, rating)
        for video, age, views, rating in crawls
    ]
    assert rows_of(
        video_recrawl_changes(spark, write_tables(tmp_path, videos=videos))
    ) == [("a", 4, 25.0, -0.5)]


def test_movie_rating_summary(spark, tmp_path):
    user_ratings = [(1, 1.0), (1, 1.0), (None, 2.0), (2, 5.0), (3, float("nan"))]
    ratings = [
        (user, 1, rating, None, date(2023, 1, 1)) for user, rating in user_ratings
    ]
    tables_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(1, "A", ""), (2, "B", "")]
    )
    assert rows_of(movie_rating_summary(spark, tables_dir)) == [
        (1, "A", 4, 2, 2.25, 1.5, 1.0, 5.0),
        (2, "B", 0, 0, None, None, None, None),
    ]
