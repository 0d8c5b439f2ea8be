"""Validate approximate queries, solvers and models against brute-force results or held-out data.

Each validator is named after a query. It takes the result as a pandas DataFrame and a DuckDB connection to the
same tables, and asserts the invariants that must hold for any input. Model validators also return whether the
model beat its baseline by the required margin, which can only be expected when the data has a learnable signal.
"""

import math

import numpy as np
import pandas as pd

_GENRE_TAGS_SQL = "(FROM (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '')"
_RATING_SPLIT_SQL = """(SELECT *, rated_at < '2023-10-01' AS training FROM ratings
             WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating))"""
_DAILY_TRIPS_SQL = """(SELECT region, trip_date, sum(trips)::BIGINT AS trips FROM dispatch
             WHERE region IS NOT NULL AND trip_date IS NOT NULL AND trips IS NOT NULL GROUP BY ALL)"""


def _join_with_reference(result, db, sql, join_keys):
    """Join the result to the output of a reference query, asserting that their keys match one-to-one."""
    joined = result.merge(
        db.execute(sql).df(), on=join_keys, how="outer", validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def _rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def _load_dense_matrix(db, name, nonzero):
    cells = db.execute(
        f"SELECT i, j, sum(v)::DOUBLE AS v FROM matrix_cells WHERE matrix_name = '{name}' GROUP BY ALL"
    )
    cells = cells.df().dropna()
    return (
        (cells[cells.v != 0] if nonzero else cells)
        .pivot(index="i", columns="j", values="v")
        .fillna(0)
    )


def approx_category_means(result, db):
    sql = """SELECT category, count(*) AS n, avg(rating) AS exact, stddev_pop(rating) AS spread FROM videos
             WHERE category IS NOT NULL AND isfinite(rating) GROUP BY ALL"""
    joined = _join_with_reference(result, db, sql, ["category"])
    assert (joined.n_rows == joined.n).all() and (
        joined.n_sampled == joined.n.clip(upper=500)
    ).all()
    tolerance = (
        np.where(joined.n > 500, 5 * joined.spread / np.sqrt(joined.n_sampled), 0)
        + 1e-9
    )
    assert ((joined.approx_mean - joined.exact).abs() <= tolerance).all()


def approx_genre_audience(result, db):
    sql = f"""SELECT genre, period, count(DISTINCT user_id) AS exact
              FROM ratings JOIN {_GENRE_TAGS_SQL} USING (movie_id), unnest([strftime(rated_at, '%Y-%m'), 'all']) AS p(period)
              WHERE user_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL"""
    joined = _join_with_reference(result, db, sql, ["genre", "period"])
    assert (
        (joined.approx_users - joined.exact).abs() <= np.maximum(2, 0.05 * joined.exact)
    ).all()


def approx_salary_quantiles(result, db):
    sql = """SELECT if(dept_id IS NULL, 'all', 'dept') AS grain, dept_id, unnest([10, 50, 90, 99]) AS pct, salaries
             FROM (SELECT dept_id, list(salary) AS salaries FROM employees
                   WHERE dept_id IS NOT NULL AND salary IS NOT NULL GROUP BY ROLLUP (dept_id))"""
    joined = _join_with_reference(
        result, db, sql, ["grain", "dept_id", "pct"]
    ).sort_values("pct")
    for row in joined.itertuples():
        assert row.n_salaries == len(row.salaries) and row.approx_salary in row.salaries
        assert (
            100 * np.sum(row.salaries < row.approx_salary)
            <= (row.pct + 1) * row.n_salaries
        )
        assert (
            100 * np.sum(row.salaries <= row.approx_salary)
            >= (row.pct - 1) * row.n_salaries
        )
    assert joined.groupby(
        "dept_id", dropna=False
    ).approx_salary.is_monotonic_increasing.all()


def approx_shared_audience_pairs(result, db):
    expected_pairs = db.execute("""
        WITH seen AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n
                      FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id, movie_id QUALIFY n >= 10)
        SELECT a.movie_id, b.movie_id, count(*), count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING jaccard >= 0.5""").fetchall()
    actual_pairs = set(result.itertuples(index=False, name=None))
    assert len(actual_pairs) == len(result) and actual_pairs <= set(expected_pairs)
    assert len(expected_pairs) - len(actual_pairs) <= math.ceil(
        len(expected_pairs) / 10
    )


def matrix_least_squares(result, db):
    a = _load_dense_matrix(db, "a", nonzero=True)
    y = (
        _load_dense_matrix(db, "vec", nonzero=False)
        .sum(axis=1)
        .reindex(a.index, fill_value=0)
    )
    assert sorted(result.j) == list(a.columns)
    x = result.set_index("j").x
    assert np.linalg.norm(a.T @ (a @ x) + 100 * x - a.T @ y) <= 0.001 * np.linalg.norm(
        a.T @ y
    )


def matrix_truncated_svd(result, db):
    a = _load_dense_matrix(db, "a", nonzero=True)
    expected = np.linalg.svd(a, compute_uv=False)[:3]
    expected = expected[expected > 1e-9 * expected[0]]
    vectors = result.pivot(index="j", columns="component", values="loading")
    singular_values = result.pivot(
        index="j", columns="component", values="singular_value"
    ).drop_duplicates()
    assert list(vectors.index) == list(a.columns) and list(vectors.columns) == list(
        range(1, len(expected) + 1)
    )
    np.testing.assert_allclose(singular_values, [expected], rtol=0.01, strict=True)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=0.001)
    np.testing.assert_allclose(
        np.linalg.norm(a @ vectors, axis=0), singular_values.iloc[0], rtol=0.01
    )


def matrix_principal_components(result, db):
    matrix = _load_dense_matrix(db, "tall", nonzero=False)
    assert sorted(result.i) == list(matrix.index)
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    rank = np.sum(singular_values > 1e-9 * singular_values[0])
    for n, scores in enumerate(result.set_index("i").sort_index().to_numpy().T):
        expected = (
            left_vectors[:, n] * singular_values[n]
            if n < rank
            else np.zeros(len(matrix))
        )
        assert (
            min(np.abs(scores - expected).max(), np.abs(scores + expected).max())
            <= 0.001 * expected.std()
        )


def rating_prediction(result, db):
    sql = f"""SELECT user_id, movie_id, avg(rating) AS later,
                     coalesce(max(usual), (SELECT avg(rating) FROM {_RATING_SPLIT_SQL} WHERE training)) AS baseline
              FROM {_RATING_SPLIT_SQL}
              LEFT JOIN (SELECT movie_id, avg(rating) AS usual FROM {_RATING_SPLIT_SQL} WHERE training GROUP BY 1) USING (movie_id)
              WHERE NOT training GROUP BY user_id, movie_id"""
    joined = _join_with_reference(result, db, sql, ["user_id", "movie_id"])
    assert (
        np.allclose(joined.actual, joined.later) and np.isfinite(joined.predicted).all()
    )
    return _rms(joined.predicted - joined.actual) <= 0.95 * _rms(
        joined.baseline - joined.actual
    )


def rating_matrix_factors(result, db):
    ratings = db.execute(
        """SELECT user_id, movie_id, avg(rating) AS v FROM ratings
                          WHERE user_id IS NOT NULL AND isfinite(rating) GROUP BY ALL"""
    ).df()
    weights = result.pivot(
        index=["side", "entity_id"], columns="factor", values="weight"
    )
    assert list(weights.columns) == list(range(1, 9)) and np.isfinite(weights).all(
        axis=None
    )
    user_factors = weights.loc["user"]
    movie_factors = weights.loc["movie"]
    assert set(user_factors.index) == set(ratings.user_id) and set(
        movie_factors.index
    ) == set(ratings.movie_id)
    predictions = (
        user_factors.loc[ratings.user_id].to_numpy()
        * movie_factors.loc[ratings.movie_id].to_numpy()
    ).sum(axis=1)
    return _rms(predictions - ratings.v) <= 0.8 * _rms(
        ratings.groupby("movie_id").v.transform("mean") - ratings.v
    )


def movie_recommendations(result, db):
    train_pairs = db.execute(
        f"SELECT DISTINCT user_id, movie_id FROM {_RATING_SPLIT_SQL} WHERE training"
    ).df()
    test_pairs = set(
        db.execute(
            f"SELECT user_id, movie_id FROM {_RATING_SPLIT_SQL} WHERE NOT training"
        ).fetchall()
    )
    movies_by_popularity = list(
        train_pairs.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_user = dict(iter(result.sort_values("place").groupby("user_id")))
    train_movies = set(movies_by_popularity)
    hits = baseline_hits = 0
    for user, rated_movies in train_pairs.groupby("user_id").movie_id.agg(set).items():
        baseline_recs = [
            movie
            for movie in movies_by_popularity[: len(rated_movies) + 10]
            if movie not in rated_movies
        ][:10]
        user_recs = recs_by_user.pop(user) if baseline_recs else result[:0]
        recommended = set(user_recs.movie_id)
        assert list(user_recs.place) == list(range(1, len(baseline_recs) + 1))
        assert (
            len(recommended) == len(user_recs)
            and recommended <= train_movies
            and not recommended & rated_movies
        )
        hits += sum((user, movie) in test_pairs for movie in recommended)
        baseline_hits += sum((user, movie) in test_pairs for movie in baseline_recs)
    assert not recs_by_user
    return hits > baseline_hits


def missing_genre_prediction(result, db):
    movies_sql = f"""(SELECT movie_id, list_distinct(list(genre)) AS tags,
                         count(genre) > 0 AND right(max(title), 6) IN ('(2020)', '(2021)') AS recent
                  FROM movies LEFT JOIN {_GENRE_TAGS_SQL} USING (movie_id) GROUP BY 1 HAVING max(title) IS NOT NULL)"""
    train_genres = (
        db.execute(f"SELECT unnest(tags) AS tag FROM {movies_sql} WHERE NOT recent")
        .df()
        .tag
    )
    joined = _join_with_reference(
        result, db, f"FROM {movies_sql} WHERE recent OR tags = []", ["movie_id"]
    )
    assert (joined.held_out == joined.recent).all() and joined.predicted_genre.isin(
        train_genres
    ).all()
    baseline_genre = train_genres.mode()[0]
    gains = [
        (row.predicted_genre in row.tags) - (baseline_genre in row.tags)
        for row in joined[joined.recent].itertuples()
    ]
    return np.mean(gains) >= 0.15


def trip_forecast(result, db):
    sql = f"""SELECT region, trip_date, baseline, trips
              FROM (SELECT region, avg(trips) AS baseline, DATE '2023-06-19' + unnest(range(14))::INT AS trip_date
                    FROM {_DAILY_TRIPS_SQL} history WHERE history.trip_date < '2023-06-19' GROUP BY region)
              LEFT JOIN {_DAILY_TRIPS_SQL} USING (region, trip_date)"""
    joined = _join_with_reference(
        result.assign(trip_date=pd.to_datetime(result.trip_date)),
        db,
        sql,
        ["region", "trip_date"],
    )
    np.testing.assert_array_equal(
        joined.actual.astype(float), joined.trips.astype(float)
    )
    assert np.isfinite(joined.forecast).all() and (joined.forecast >= 0).all()
    return (joined.forecast - joined.actual).abs().mean() <= 0.7 * (
        joined.baseline - joined.actual
    ).abs().mean()


def region_weekday_clusters(result, db):
    means = db.execute(
        f"SELECT region, isodow(trip_date) AS dow, avg(trips) AS v FROM {_DAILY_TRIPS_SQL} GROUP BY ALL"
    ).df()
    means = means.pivot(index="region", columns="dow", values="v")
    means = means[(means > 0).sum(axis=1) == 7]
    profiles = means.div(means.sum(axis=1), axis=0)
    result = result.set_index("region").sort_index()
    assert (
        list(result.index) == list(profiles.index)
        and result.cluster_id.between(0, 3).all()
    )
    centroid_offsets = profiles - profiles.groupby(result.cluster_id).transform("mean")
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(centroid_offsets, axis=1), atol=1e-9
    )
    return np.sum(result.distance**2) <= 0.15 * np.sum(
        (profiles - profiles.mean()).to_numpy() ** 2
    )


def video_rating_prediction(result, db):
    rated_sql = """(SELECT *, video_id IN (SELECT video_id FROM videos WHERE age_days <= 60) AS is_new FROM videos
                WHERE isfinite(rating) AND rating > 0)"""
    sql = f"""SELECT video_id, avg(rating) AS later, (SELECT avg(rating) FROM {rated_sql} WHERE NOT is_new) AS baseline
              FROM {rated_sql} WHERE is_new GROUP BY video_id"""
    joined = _join_with_reference(result, db, sql, ["video_id"])
    assert (
        np.allclose(joined.actual, joined.later) and np.isfinite(joined.predicted).all()
    )
    return _rms(joined.predicted - joined.actual) <= 0.92 * _rms(
        joined.baseline - joined.actual
    )
