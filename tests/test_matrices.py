"""Test matrix, solver and graph operators against NumPy and hand-built cases."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tabulon.models.recommender import recommend
from tabulon.operators import similarity
from tabulon.operators.graphs import connected_components, pagerank, count_triangles
from tabulon.operators.matrix import (
    elementwise_product,
    gram_matrix,
    matrix_add,
    matrix_multiply,
    matrix_times_vector,
)
from tabulon.operators.paths import shortest_paths
from tabulon.operators.similarity import (
    column_cosines,
    find_nearest_columns,
    find_overlapping_columns,
)
from tabulon.operators.solvers import NotConvergedError, power_iteration, ridge_solve
from tabulon.operators.spectral import principal_components, truncated_svd
from tabulon.plans.movies.audiences import similar_movies
from tabulon.session import BROADCAST_ROWS, ROWS_PER_TASK
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    rows_of,
    settings,
    get_shuffle_file_sizes,
    count_shuffle_records,
    write_tables,
)


@pytest.fixture
def entries(spark):
    return lambda rows: create_df(spark, rows, "i long, j long, v long")


@pytest.fixture
def sparse(entries):
    return lambda array: entries(
        [(i, j, int(v)) for (i, j), v in np.ndenumerate(array) if v]
    )


def to_dense_array(df, shape):
    array = np.zeros(shape, dtype=np.int64)
    for row in df.collect():
        array[row.i, row.j] = row.v
    return array


def random_matrix(seed, shape, density=0.4):
    rng = np.random.default_rng(seed)
    return rng.integers(-9, 10, shape) * (rng.random(shape) < density)


@pytest.mark.parametrize("large", [False, True])
def test_arithmetic_matches_numpy(request, sparse, large):
    if large:
        request.getfixturevalue("as_if_large")
    a = random_matrix(1, (9, 7))
    b = random_matrix(2, (7, 12))
    c = random_matrix(3, (9, 7))
    a[:, 0], b[0] = 2**26 + 1, 2**28 + 1
    assert (
        to_dense_array(matrix_multiply(sparse(a), sparse(b)), (9, 12)) == a @ b
    ).all()
    assert (to_dense_array(gram_matrix(sparse(a)), (7, 7)) == a.T @ a).all()
    assert (
        to_dense_array(matrix_add(sparse(a), sparse(c), sparse(c)), (9, 7)) == a + 2 * c
    ).all()
    assert (
        to_dense_array(elementwise_product(sparse(a), sparse(c)), (9, 7)) == a * c
    ).all()
    assert rows_of(matrix_times_vector(sparse(a), sparse(b[:, :1]))) == list(
        enumerate(a @ b[:, 0])
    )


def test_matrix_multiply_supports_self_multiplication(sparse):
    a = random_matrix(4, (6, 6))
    matrix = sparse(a)
    assert (
        to_dense_array(matrix_multiply(matrix_multiply(matrix, matrix), matrix), (6, 6))
        == a @ a @ a
    ).all()


def test_duplicate_entries_are_summed_before_multiplication(entries):
    cancelling_df = entries([(0, 0, 2**62), (0, 0, -(2**62)), (1, 0, None)])
    assert rows_of(matrix_multiply(cancelling_df, entries([(0, 5, 4)]))) == [(0, 5, 0)]
    with pytest.raises(Exception, match="overflow"):
        matrix_multiply(entries([(0, 0, 2**62)]), entries([(0, 5, 4)])).collect()


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_ROWS: 0}, LARGE_DATA_CONF],
    ids=["small", "large", "uneven"],
)
def test_sparse_product_handles_nulls_duplicates_zeros_and_overflow(
    spark, entries, limits
):
    a = [
        (0, 0, 2**62),
        (0, 0, -(2**62)),
        (1, 0, None),
        (2, 2, 7),
        (3, None, 1),
        (None, 1, 2),
        (4, 0, 1),
    ]
    a += 6 * [(4, 1, 1)]
    b = entries(
        [
            (0, -5000, 4),
            (0, 5000, 3),
            (1, 5000, -1),
            (1, 5000, -1),
            (1, None, 5),
            (2, 0, None),
            (None, 0, 1),
        ]
    )
    expected = [(None, None, 10), (None, 5000, -4), (0, -5000, 0), (0, 5000, 0)]
    expected += [(4, None, 30), (4, -5000, 4), (4, 5000, -9)]
    with settings(spark, limits):
        assert rows_of(matrix_multiply(entries(a), b)) == expected
        with pytest.raises(Exception, match="overflow"):
            matrix_multiply(entries([*a, (5, 0, 2**62)]), b).collect()


@pytest.mark.parametrize("full_side", ["left", "right"])
def test_sparse_product_distributes_skewed_row_across_partitions(spark, full_side):
    dense_row, diagonal = (
        spark.range(4000).selectExpr(f"{i} AS i", "id * 1000 AS j", "2L AS v")
        for i in (0, "id * 1000")
    )
    a, b = (dense_row, diagonal) if full_side == "left" else (diagonal, dense_row)
    with settings(spark, LARGE_DATA_CONF | {ROWS_PER_TASK: 100}):
        product = (
            matrix_multiply(a, b).withColumn("task", spark_partition_id()).toPandas()
        )
    assert list(product.v) == 4000 * [4] and product.task.value_counts().max() < 1200


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_full_rows", [1, 2, 4])
def test_cosines_are_exact_when_densest_rows_are_handled_separately(
    sparse, n_full_rows
):
    a = np.abs(random_matrix(5, (25, 20), density=0.15))
    a[:n_full_rows] += 1
    n_common = np.sign(a).T @ np.sign(a)
    normalized = a / np.linalg.norm(a, axis=0)
    expected = [
        (x, y, n, normalized[:, x] @ normalized[:, y])
        for (x, y), n in np.ndenumerate(n_common)
        if x < y and n >= 3
    ]
    np.testing.assert_allclose(
        rows_of(column_cosines(sparse(a), min_common=3)), expected
    )


def test_overlap_counts_include_row_shared_by_all_columns(spark):
    paired_columns = spark.range(1000).selectExpr(
        "id AS j", "sequence(id DIV 2 * 20 + id % 2, id DIV 2 * 20 + 10) AS own"
    )
    members = paired_columns.selectExpr("j", "explode(array_append(own, -1L)) AS i")
    pairs = find_overlapping_columns(members, min_jaccard=0.5, min_size=10)
    assert rows_of(pairs) == [(j, j + 1, 11, 11 / 12) for j in range(0, 1000, 2)]


@pytest.fixture
def pairs_formed(monkeypatch):
    """Record the row count of each candidate-pair join in the similarity operators."""
    pair_counts = []

    def spy_on(join_fn):
        def wrapper(*args):
            pair_counts.append((pairs := join_fn(*args)).count())
            return pairs

        return wrapper

    for name in ("tiled_join", "tiled_self_join"):
        monkeypatch.setattr(similarity, name, spy_on(getattr(similarity, name)))
    return pair_counts


def assert_neighbors_match_numpy(result, a, k):
    n_common = np.sign(a).T @ np.sign(a * 1.0)
    normalized = a / np.linalg.norm(a, axis=0)
    cosines = normalized.T @ normalized
    np.fill_diagonal(n_common, 0)
    expected = []
    for j, order in enumerate(np.argsort(-cosines.round(9), kind="stable")):
        nearest = order[n_common[j, order] >= 3][:k]
        expected += [
            (j, other, n_common[j, other], cosines[j, other], rank)
            for rank, other in enumerate(nearest, 1)
        ]
    np.testing.assert_allclose(rows_of(result), sorted(expected))


def test_nearest_columns_avoid_quadratic_join_on_dense_rows(sparse, pairs_formed):
    a = np.abs(random_matrix(12, (1200, 1500), density=0.005))
    a[:3] = np.random.default_rng(13).integers(1, 6, (3, 1500))
    assert_neighbors_match_numpy(
        find_nearest_columns(sparse(a), k=5, min_common=3), a, 5
    )
    assert sum(pairs_formed) < 3 * 1500**2 / 25


@pytest.mark.usefixtures("as_if_large")
def test_nearest_columns_with_ties_and_dense_rows_beyond_pruning_limit(sparse):
    a = np.sign(np.abs(random_matrix(14, (60, 100), density=0.05)))
    a[:4], a[4:, 80:] = 1, 0
    assert_neighbors_match_numpy(
        find_nearest_columns(sparse(a), k=5, min_common=3), a, 5
    )


def test_recommend_bounds_candidate_pairs_for_heavy_users(spark, pairs_formed):
    interactions = spark.range(9000).selectExpr(
        "if(id < 8000, id DIV 2000, id) AS i", "id % 2000 AS j"
    )
    assert recommend(interactions, k=2).count() == 2000
    assert sum(pairs_formed) < 40 * 9000


def test_cosines_bound_shuffle_bytes_for_mostly_unique_pairs(spark):
    random_entries = (
        spark.range(100_000)
        .selectExpr("id DIV 20 AS i", "pmod(xxhash64(id), 20000) AS j")
        .distinct()
    )
    similar_columns = spark.range(7).selectExpr(
        "-1 - id DIV 2 AS i", "-1 - id % 2 AS j"
    )
    cosines = column_cosines(
        random_entries.union(similar_columns).selectExpr("*", "1D AS v"), min_common=3
    )
    files_before = get_shuffle_file_sizes(spark)
    assert rows_of(cosines)[0] == pytest.approx((-2, -1, 3, 3 / 12**0.5))
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in files_before
    )
    n_pairs = 5000 * 20 * 19 / 2
    assert shuffle_bytes < 13 * n_pairs


def test_popularity_fallback_does_not_shuffle_complete_recommendation_lists(spark):
    interactions = (
        spark.range(3600)
        .selectExpr("id DIV 12 AS i", "id % 12 AS j")
        .where("(i + j) % 12 < 6")
    )
    recommendations = recommend(interactions, k=4)
    assert (
        count_shuffle_records(recommendations) <= interactions.count() + 2 * 12
        and recommendations.count() == 300 * 4
    )


@pytest.mark.parametrize("large", [False, True])
def test_all_overlaps_are_found_without_joining_on_dense_rows(
    request, spark, pairs_formed, large
):
    if large:
        request.getfixturevalue("as_if_large")
    # Paired columns have 10 and 11 rows and share 7 (3 are in every column), so Jaccard is exactly at the threshold.
    row_ids_expr = (
        "sequence(id DIV 2 * 20 + 3 * (id % 2), id DIV 2 * 20 + 6 + 4 * (id % 2))"
    )
    members = spark.range(400).selectExpr(
        "id AS j", f"explode(concat({row_ids_expr}, array(-1L, -2L, -3L))) AS i"
    )
    assert rows_of(find_overlapping_columns(members, 0.5, min_size=10)) == [
        (j, j + 1, 7, 0.5) for j in range(0, 400, 2)
    ]
    assert sum(pairs_formed) < 10_000


def test_overlaps_match_brute_force(sparse):
    rng = np.random.default_rng(15)
    a = (
        rng.random((30, 150)) < np.outer(rng.random(30), rng.uniform(0.3, 1.3, 150))
    ).astype(int)
    n_common, sizes = a.T @ a, a.sum(axis=0)
    jaccard = n_common / (np.add.outer(sizes, sizes) - n_common)
    match_mask = np.triu(jaccard >= 0.5, 1) & (np.minimum.outer(sizes, sizes) >= 5)
    expected = [
        (x, y, n_common[x, y], jaccard[x, y]) for x, y in np.argwhere(match_mask)
    ]
    assert rows_of(find_overlapping_columns(sparse(a), 0.5, min_size=5)) == expected


def test_power_iteration_handles_nilpotent_matrix(entries):
    assert rows_of(power_iteration(entries([(0, 1, 2), (1, 2, 3)]), 10)) == [
        (i, 0.0, 0.0) for i in range(3)
    ]
    assert rows_of(power_iteration(entries([(0, 1, 2), (1, 2, 4)]), 1)) == [
        (0, 0.5, 4.0),
        (1, 1.0, 4.0),
        (2, 0.0, 4.0),
    ]


def test_ridge_solve_handles_zero_target_and_raises_on_non_convergence(sparse):
    a = sparse(random_matrix(6, (8, 5), density=1))
    assert rows_of(ridge_solve(a, sparse(np.zeros((8, 1))), penalty=1.0)) == [
        (j, 0.0) for j in range(5)
    ]
    with pytest.raises(NotConvergedError):
        ridge_solve(
            a, sparse(np.ones((8, 1))), penalty=1.0, tolerance=1e-9, max_iterations=1
        )


@pytest.mark.parametrize(
    "a",
    [
        pytest.param(
            random_matrix(7, (15, 2), 1) @ random_matrix(8, (2, 14), 1), id="rank two"
        ),
        pytest.param(
            np.diag([3_000_000, 900, 30, 9, 8, 7, 6, 5, 4, 3, 2, 1]), id="steep"
        ),
        pytest.param(
            np.diag([5_000_000_000, 900, 30]), id="steeper than a square can hold"
        ),
        pytest.param(
            np.diag([5_000_000_000, 900, 30, *[3, 2, 1] * 30]), id="steep and wide"
        ),
        pytest.param(5 * np.eye(20), id="flat"),
        pytest.param(np.array([[3], [4]]), id="one column"),
    ],
)
def test_singular_values(sparse, a):
    result = truncated_svd(sparse(a), 3).toPandas()
    expected = np.linalg.svd(a, compute_uv=False)[: min(3, np.linalg.matrix_rank(a))]
    vectors = result.pivot(index="j", columns="component", values="loading")
    np.testing.assert_allclose(
        result.groupby("component").singular_value.max(), expected, rtol=0.005
    )
    np.testing.assert_allclose(
        np.linalg.norm(a[:, vectors.index] @ vectors, axis=0), expected, rtol=0.005
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-6)


def test_svd_finds_top_singular_value_in_nearly_flat_spectrum(spark):
    diagonal = spark.range(20_000).selectExpr(
        "id AS i", "id AS j", "if(id = 77, 12L, 10L) AS v"
    )
    assert truncated_svd(diagonal, 1).first().singular_value == pytest.approx(
        12, rel=0.005
    )


def assert_pca_matches_numpy(result, a, rank=3):
    scores = np.array(rows_of(result))[:, 1:]
    left_vectors, singular_values, _ = np.linalg.svd(
        a - a.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :rank] * singular_values[:rank]
    aligned = scores[:, :rank] * np.sign((scores[:, :rank] * expected).sum(axis=0))
    assert (np.abs(aligned - expected) < 1e-4 * expected.std(axis=0)).all()
    assert not scores[:, rank:].any()


@pytest.mark.parametrize("width", [12, 60])
def test_principal_components_beyond_matrix_rank_are_zero(sparse, width):
    a = random_matrix(9, (20, 2), 1) @ random_matrix(10, (2, width), 0.7) + 100 * (
        np.arange(width) % 3
    )
    scores = np.array(rows_of(principal_components(sparse(a), 3)))[:, 1:]
    left_vectors, singular_values, _ = np.linalg.svd(
        a - a.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, :2] * singular_values[:2]
    np.testing.assert_allclose(
        scores[:, :2] * np.sign(scores[0, :2] * expected[0]), expected, atol=1e-4
    )
    assert not scores[:, 2].any()


def test_pca_preserves_small_components_with_extreme_scale_and_offset(sparse):
    a = np.array([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]]) * [
        5_000_000_000,
        9,
        3,
    ]
    assert_pca_matches_numpy(principal_components(sparse(a + [0, 0, 2**60]), 3), a)
    assert_pca_matches_numpy(
        principal_components(sparse(np.full((3, 2), 7)), 3), np.full((3, 2), 7), rank=0
    )


@pytest.mark.parametrize(("width", "most_steps"), [(40, 3), (41, 3), (200, 25)])
def test_pca_converges_in_few_iterations_with_close_eigenvalues(
    sparse, writes, width, most_steps
):
    a = random_matrix(width, (1000, width), density=1)
    assert_pca_matches_numpy(principal_components(sparse(a), 3), a)
    assert sum("/state-" in write.path for write in writes) <= 2 * most_steps


def test_connected_components_of_long_permuted_chain(entries):
    chain = np.random.default_rng(11).permutation(400).tolist()
    edges = [(src, dst, 1) for src, dst in zip(chain, chain[1:], strict=False)] + [
        (500, 500, 1),
        (601, 600, -1),
    ]
    expected = [(node, 0, 400) for node in range(400)] + [
        (500, 500, 1),
        (600, 600, 2),
        (601, 600, 2),
    ]
    assert rows_of(connected_components(entries(edges))) == expected


@pytest.mark.usefixtures("as_if_large")
def test_count_triangles_on_wheel_graph(entries):
    rim_edges = [(n, (n + 1) % 300, 1) for n in range(300)]
    counts = count_triangles(
        entries(
            rim_edges + [(1000, n, 1) for n in range(300)] + [(5, 1000, 1), (7, 7, 1)]
        )
    )
    assert rows_of(counts) == [(n, 3, 2) for n in range(300)] + [(1000, 300, 300)]


def test_pagerank_redistributes_dangling_node_score(entries):
    scores = np.full(3, 1 / 3)
    for _ in range(6):
        scores = 0.05 + 0.85 * scores @ np.array(
            [[0, 0.75, 0.25], [0, 0.5, 0.5], [1 / 3] * 3]
        )
    ranked = pagerank(
        entries([(0, 1, 3), (0, 2, 1), (1, 1, 2), (1, 2, 2)]), iterations=6
    )
    np.testing.assert_allclose(rows_of(ranked), list(enumerate(scores)))


def test_shortest_paths_minimize_cost_and_break_ties_by_hop_count(spark, entries):
    edges = [(n + 1, n, 1) for n in range(17)] + [
        (17, 0, 18),
        (3, 0, 3),
        (0, 99, 1),
        (16, 1, 2**63 - 1),
    ]
    paths = shortest_paths(entries(edges), spark.range(1).toDF("node"))
    assert rows_of(paths) == [(n, n, n if n < 3 else n - 2) for n in range(18)]


@pytest.mark.parametrize("two_way", [False, True])
def test_shortest_paths_converge_in_few_iterations_on_long_chain(
    spark, entries, writes, two_way
):
    costs = np.random.default_rng(16).integers(1, 9, 2000).tolist()
    edges = [(n + 1, n, cost) for n, cost in enumerate(costs)] + [
        (n, n + 1, 1) for n in range(2000 * two_way)
    ]
    cycle_edges = [(5000 + n, 5000 + (n + 1) % 3, 1) for n in range(3)]
    paths = shortest_paths(entries(edges + cycle_edges), spark.range(1).toDF("node"))
    assert rows_of(paths) == [(n, sum(costs[:n]), n) for n in range(2001)]
    assert len(writes) < 40


def test_shortest_paths_raise_on_int64_overflow(spark, entries):
    with pytest.raises(OverflowError):
        shortest_paths(
            entries([(1, 0, 2**62), (2, 1, 2**62), (3, 2, 1), (2, 3, 1)]),
            spark.range(1).toDF("node"),
        )
