"""Test models on synthetic data with known results, and check for leakage of held-out rows."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tabulon.models import factor_blocks
from tabulon.models.clusters import assign_clusters
from tabulon.models.factors import factorize
from tabulon.models.offsets import fit_bias_model
from tabulon.models.recommender import recommend
from tabulon.models.tagger import predict_tags
from tabulon.plans.dispatch.predictions import forecast_trips, trip_forecast
from tabulon.plans.movies.predictions import (
    missing_genre_prediction,
    movie_recommendations,
    rating_prediction,
)
from tabulon.plans.videos.predictions import video_rating_prediction
from tabulon.session import MAX_ROWS_PER_TASK, ROWS_PER_TASK
from tests import awkward
from tests.support import (
    assert_same_table,
    create_df,
    rows_of,
    settings,
    get_shuffle_file_sizes,
    write_tables,
)


def test_bias_model_recovers_additive_effects_and_handles_unseen_keys(spark):
    rows = [(a, b, 3.0 + a - 2 * b) for a in (-1, 0, 1) for b in (-1, 1)]
    model = fit_bias_model(
        create_df(spark, rows, "a long, b long, v double"),
        "a",
        "b",
        "v",
        damping=0,
        sweeps=2,
    )
    test_df = create_df(spark, [(1, -1), (1, 99), (None, None)], "a long, b long")
    assert rows_of(model.predict(test_df, "v")) == [
        (None, None, 3.0),
        (1, -1, 6.0),
        (1, 99, 4.0),
    ]


def test_factorize_recovers_missing_entries_of_low_rank_matrix(spark):
    rng, id_offset = np.random.default_rng(1), 2**62
    matrix = rng.uniform(0.5, 2, (40, 2)) @ rng.uniform(0.5, 2, (2, 30))
    observed_mask = rng.random(matrix.shape) < 0.7
    cells = [
        (id_offset + i, j, v)
        for (i, j), v in np.ndenumerate(matrix)
        if observed_mask[i, j]
    ]
    factors = factorize(
        create_df(spark, cells, "i long, j long, v double"),
        rank=2,
        penalty=1e-4,
        sweeps=6,
    )
    left, right = (
        np.array([weights for _, weights in rows_of(factor_df)])
        for factor_df in factors
    )
    assert np.abs(left @ right.T - matrix)[~observed_mask].mean() < 0.02


def test_factorize_avoids_per_cell_weight_shuffle_and_per_step_writes(spark, writes):
    cells = spark.range(200_000).selectExpr(
        "id DIV 20 AS i", "pmod(xxhash64(id), 5000) AS j", "id % 9 / 2 AS v"
    )
    files_before = get_shuffle_file_sizes(spark)
    factorize(cells, rank=8, penalty=0.05, sweeps=2)
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in files_before
    )
    naive_shuffle_bytes = 200_000 * 4 * 8 * 8
    assert shuffle_bytes < naive_shuffle_bytes / 2 and len(writes) == 3


def reference_refit(cells, fixed_factors, penalty):
    fitted = {}
    for key in {i for i, j, _ in cells if j is not None and j in fixed_factors}:
        observations = [
            (fixed_factors[j], v)
            for i, j, v in cells
            if i == key and j is not None and j in fixed_factors
        ]
        a, v = map(np.array, zip(*observations, strict=True))
        fitted[key] = np.linalg.solve(
            a.T @ a + penalty * len(v) * np.eye(a.shape[1]), a.T @ v
        )
    return fitted


@pytest.mark.parametrize(("kind", "as_id"), [("long", int), ("string", str)])
def test_blocked_als_matches_reference_with_hot_duplicate_and_null_keys(
    spark, monkeypatch, kind, as_id
):
    monkeypatch.setattr(factor_blocks, "_KEYS_PER_PARCEL", 2)
    rng = random.Random(3)
    coordinates = [(rng.randrange(-40, 80), rng.randrange(60)) for _ in range(500)]
    coordinates += [(i, 7) for i in range(200)] + [(5, j) for j in range(150)]
    cells = [(i, as_id(j), rng.uniform(1, 5)) for i, j in coordinates]
    cells += [
        (None, as_id(3), 1.0),
        (None, as_id(999), 2.0),
        (4, None, 3.0),
        (999, None, 4.0),
        (None, None, 5.0),
    ]
    df = create_df(spark, cells, f"i long, j {kind}, v double")
    column_factors = dict(
        df.selectExpr("j", "array(1D, xxhash64(j, 'f1') / pow(2, 64))").collect()
    )
    for _ in range(2):
        row_factors = reference_refit(cells, column_factors, 0.05)
        column_factors = reference_refit(
            [(j, i, v) for i, j, v in cells], row_factors, 0.05
        )
    with settings(spark, {ROWS_PER_TASK: 4, MAX_ROWS_PER_TASK: 100}):
        factors = factorize(df, rank=2, penalty=0.05, sweeps=2)
    for actual, expected in zip(
        map(rows_of, factors), (row_factors, column_factors), strict=True
    ):
        assert len(actual) == len(expected) and dict(actual).keys() == expected.keys()
        np.testing.assert_allclose(
            [weights for _, weights in actual],
            [expected[key] for key, _ in actual],
            0,
            1e-10,
        )


def test_recommend_uses_item_similarity_with_popularity_fallback(spark):
    similar_item_rows = [(user, item) for user in range(3) for item in (10, 11)]
    popular_item_rows = [(user, 1) for user in range(20, 29)] + [
        (user, 2) for user in range(30, 35)
    ]
    rows = (
        similar_item_rows
        + popular_item_rows
        + [(50, 10), (50, 10)]
        + [(60, item) for item in (1, 2, 10, 11)]
        + [(61, 1), (61, 2), (61, 11)]
    )
    recommendations = recommend(create_df(spark, rows, "i long, j long"), k=2).where(
        "i >= 50"
    )
    assert rows_of(recommendations) == [(50, 1, 11), (50, 2, 1), (61, 1, 10)]


def test_tagger_predicts_from_tokens_and_falls_back_to_most_frequent_tag(spark):
    # The titles are synthetic test data.
    examples = (
        [("The Dragon", ["Fantasy"])] * 20
        + [("The Letter", ["Drama"])] * 30
        + [("밤", ["War"])] * 20
    )
    items = list(
        enumerate(["the DRAGON returns (2020)", "밤 2", "Unheard Of", "300", "", None])
    )
    tags = predict_tags(
        create_df(spark, examples, "text string, tags array<string>"),
        create_df(spark, items, "id long, text string"),
    )
    assert [tag for _, tag in rows_of(tags)] == [
        "Fantasy",
        "War",
        "Drama",
        "Drama",
        "Drama",
        "Drama",
    ]


def test_assign_clusters_recovers_imbalanced_clusters(spark):
    rng = random.Random(2)
    points = [
        (n, [n + rng.gauss(0, 0.01), n % 2])
        for n, size in enumerate([300, 30, 5, 2])
        for _ in range(size)
    ]
    assignments = assign_clusters(
        create_df(spark, points, "kind long, point array<double>"), "point", 4
    ).toPandas()
    assert (
        len(assignments.groupby(["kind", "cluster_id"]))
        == assignments.cluster_id.nunique()
        == 4
    )
    assert assignments.distance.max() < 0.05


def test_fewer_points_than_clusters(spark):
    assignments = assign_clusters(
        create_df(spark, [([1.0],), ([1.0],), ([2.0],)], "point array<double>"),
        "point",
        4,
    )
    assert [row.distance for row in assignments.collect()] == [0.0] * 3


def test_forecast_keeps_weekly_seasonality_ignores_outlier_and_tracks_recent_level(
    spark,
):
    start = date(2023, 6, 19)
    weekday_trips = [10, 20, 30, 40, 50, 60, 70]
    days = [start - timedelta(days_ago) for days_ago in range(1, 141)]
    levels = dict.fromkeys(days[:28], 2) | {days[60]: 50}
    daily_trips = [
        ("a", day, weekday_trips[day.weekday()] * levels.get(day, 1)) for day in days
    ]
    daily_trips += [("negative", days[0], -5), ("once", days[100], 8)]
    forecasts = forecast_trips(
        create_df(spark, daily_trips, "region string, trip_date date, trips long"),
        start,
        7,
    )
    assert [row[2] for row in rows_of(forecasts)] == [
        2.0 * trips for trips in weekday_trips
    ] + [0.0] * 7 + [8.0] * 7


def with_other_later_ratings():
    cutoff = datetime(2023, 10, 1)
    return [
        (u, m, 5 - r if r and ts and ts >= cutoff else r, ts, dt)
        for u, m, r, ts, dt in awkward.RATINGS
    ]


def without_later_ratings():
    return [row for row in awkward.RATINGS if row[3] and row[3] < datetime(2023, 10, 1)]


def with_other_later_trips():
    cutoff = date(2023, 6, 19)
    return [
        (region, day, v, 9999 if day and day >= cutoff else t, dt)
        for region, day, v, t, dt in awkward.DISPATCH
    ]


def with_other_ratings_of_new_videos():
    new_video_ids = {
        row[0] for row in awkward.VIDEOS if row[2] is not None and row[2] <= 60
    }
    return [
        (*row[:6], 2 * row[6]) if row[0] in new_video_ids and row[6] else row
        for row in awkward.VIDEOS
    ]


def with_other_tags_of_recent_movies():
    titles = dict(
        sorted(
            (movie_id, title)
            for movie_id, title, _ in awkward.MOVIES
            if title is not None
        )
    )
    recent_movie_ids = {
        movie_id
        for movie_id, title in titles.items()
        if title.endswith(("(2020)", "(2021)"))
    }
    return [
        (
            movie_id,
            title,
            (
                "Other"
                if movie_id in recent_movie_ids and (tags or "").strip("|")
                else tags
            ),
        )
        for movie_id, title, tags in awkward.MOVIES
    ]


@pytest.mark.parametrize(
    ("query", "table", "changed_rows"),
    [
        (rating_prediction, "ratings", with_other_later_ratings),
        (movie_recommendations, "ratings", without_later_ratings),
        (trip_forecast, "dispatch", with_other_later_trips),
        (video_rating_prediction, "videos", with_other_ratings_of_new_videos),
        (missing_genre_prediction, "movies", with_other_tags_of_recent_movies),
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, awkward_tables, tmp_path, query, table, changed_rows
):
    changed_tables = write_tables(tmp_path, **{table: changed_rows()})
    before, after = (
        query(spark, tables).drop("actual").toArrow()
        for tables in (awkward_tables, changed_tables)
    )
    assert before.num_rows > 0
    assert_same_table(after, before)
