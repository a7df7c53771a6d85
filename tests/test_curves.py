"""Check nearest neighbours and clustering of case curves against brute-force distances."""

from collections import defaultdict

import numpy as np
import pytest

from epiledger.models import queries
from epiledger.operators import clustering
from epiledger.operators.neighbours import nearest_neighbours
from tests.helpers import run_sql


def exact_curves(data_dir: str) -> dict[str, np.ndarray]:
    weekly_cases = run_sql(
        data_dir,
        """SELECT location, (report_date - DATE '2020-01-02') // 7, sum(new_cases) AS cases
        FROM daily_reports
        WHERE location IS NOT NULL AND report_date BETWEEN '2020-01-02' AND '2020-04-08'
        GROUP BY ALL HAVING cases > 0""",
    )
    counts = defaultdict(lambda: np.zeros(14))
    for location, week, cases in weekly_cases.fetchall():
        counts[location][week] = cases
    return {location: values / values.sum() for location, values in counts.items()}


def make_points_df(spark, points: dict[str, np.ndarray]):
    rows = [(point_id, point.tolist()) for point_id, point in points.items()]
    return spark.createDataFrame(rows, "id string, point array<double>")


def validate_and_get_recall(result, points: dict[str, np.ndarray]) -> float:
    """Validate the ranks and distances of a nearest-neighbour result and return recall@k."""
    matches_by_id, hits = defaultdict(list), []
    for point_id, *match in result.collect():
        matches_by_id[point_id].append(match)
    assert matches_by_id.keys() == points.keys()
    vectors = np.array(list(points.values()))
    k = min(5, len(points) - 1)
    for point_id, point in points.items():
        ranks, neighbours, distances = zip(*sorted(matches_by_id[point_id]))
        assert ranks == tuple(range(1, k + 1))
        assert len({point_id, *neighbours}) == k + 1
        assert list(distances) == sorted(distances)
        assert distances == pytest.approx(
            [np.linalg.norm(point - points[n]) for n in neighbours]
        )
        kth_distance = np.sort(np.linalg.norm(vectors - point, axis=1))[k]
        hits += [distance <= kth_distance + 1e-9 for distance in distances]
    return np.mean(hits)


def validate_and_get_inertia(result, points: dict[str, np.ndarray]) -> float:
    """Validate cluster assignments and return the inertia (within-cluster sum of squares)."""
    ids, labels, distances = zip(*result.collect())
    assert sorted(ids) == sorted(points)
    vectors, labels = np.array([points[point_id] for point_id in ids]), np.array(labels)
    expected_labels = range(min(4, len(np.unique(vectors, axis=0))))
    assert set(labels) == set(expected_labels)
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in expected_labels]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    return np.square(distances).sum()


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_similar_curves_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.approx_similar_curves(spark, data_dir)
    assert validate_and_get_recall(result, exact_curves(data_dir)) >= 0.97


def test_knn_recall_across_blocks_with_duplicate_points(spark, as_if_huge):
    vectors = np.random.default_rng(2).dirichlet(np.ones(5), 3000)
    vectors[::3] = vectors[0]
    points = {f"point {n}": vector for n, vector in enumerate(vectors)}
    result = nearest_neighbours(make_points_df(spark, points), 5, block_size=64)
    assert validate_and_get_recall(result, points) >= 0.95


@pytest.mark.parametrize("size", [64, 65])
def test_knn_recall_at_block_size_boundary(spark, size):
    vectors = np.random.default_rng(3).dirichlet(np.ones(3), size)
    points = {f"point {n}": vector for n, vector in enumerate(vectors)}
    result = nearest_neighbours(make_points_df(spark, points), 5, block_size=64)
    assert validate_and_get_recall(result, points) >= 0.95


def test_knn_with_fewer_than_k_points(spark):
    points = dict(zip("abc", np.eye(3)))
    assert (
        validate_and_get_recall(
            nearest_neighbours(make_points_df(spark, points), 5), points
        )
        == 1
    )
    assert nearest_neighbours(make_points_df(spark, {"a": points["a"]}), 5).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir", "awkward_dir"])
def test_clusters_explain_at_least_half_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    curves = exact_curves(data_dir)
    total_sum_squares = np.var(list(curves.values()), axis=0).sum() * len(curves)
    assert (
        validate_and_get_inertia(queries.curve_clusters(spark, data_dir), curves)
        <= total_sum_squares / 2
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_k_means_separates_rare_distinct_points(spark, distinct):
    vectors = [np.array([0.1, 0.9])] * 300
    vectors += [
        np.array([0.1 + 1e-8**n, 0.9]) for n in np.linspace(0.1, 1, distinct - 1)
    ]
    points = {f"point {n}": vector for n, vector in enumerate(vectors)}
    result = clustering.k_means(make_points_df(spark, points), "point", 4).drop("point")
    assert validate_and_get_inertia(result, points) == pytest.approx(0)


def test_k_means_assigns_centroid_to_heavily_duplicated_point(spark):
    centroids = np.eye(4)
    vectors = centroids[np.arange(600) % 3] + np.random.default_rng(8).normal(
        0, 0.01, (600, 4)
    )
    points = {
        f"point {n}": vector
        for n, vector in enumerate([*vectors, *[centroids[3]] * 300])
    }
    result = clustering.k_means(make_points_df(spark, points), "point", 4).drop("point")
    assert validate_and_get_inertia(result, points) < 1


def test_k_means_reseeds_empty_cluster(spark, monkeypatch):
    initial_centroids = np.array([[0.0], [1.0], [2.0], [500.0]])
    monkeypatch.setattr(clustering, "_best_start", lambda *_: initial_centroids)
    points = {f"point {n}": np.array([float(n)]) for n in (0, 1, 2, 10, 11, 20, 21)}
    result = clustering.k_means(make_points_df(spark, points), "point", 4).drop("point")
    assert validate_and_get_inertia(result, points) == pytest.approx(1.5)


def test_k_means_assigns_centroid_to_single_outlier_in_large_input(spark):
    vectors = np.random.default_rng(9).normal(np.eye(3)[np.arange(20_000) % 3], 1e-3)
    points = {
        f"point {n}": vector for n, vector in enumerate([*vectors, np.full(3, 9.0)])
    }
    result = clustering.k_means(make_points_df(spark, points), "point", 4).drop("point")
    assert validate_and_get_inertia(result, points) < 1


def test_k_means_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.k_means(
            make_points_df(spark, dict(zip("abc", np.eye(3)))), "point", 2
        )
