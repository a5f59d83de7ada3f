"""Test k-means operators and queries against distances computed with NumPy."""

import numpy as np
import pytest

from gleanery.operators import centroids
from gleanery.plans import traffic_sql
from gleanery.plans.traffic import connection_refine_centroids
from gleanery.runtime.frames import create_small_df
from tests.support import run_sql, to_sorted_tuples


def compute_distances_to_centers(points, centers):
    return np.column_stack(
        [np.linalg.norm(points - center, axis=1) for center in centers]
    )


def compute_sum_of_squares(points):
    return np.square(points - points.mean(axis=0)).sum()


def test_multi_pass_clustering_matches_single_pass(spark, monkeypatch):
    values_by_label = {
        "e": [0, 2, 30],
        "b": [1],
        "a": [1],
        "d": [20, 90],
        "c": [50],
        None: [7, 70],
    }
    rows = [
        ([float(value)], label)
        for label, values in values_by_label.items()
        for value in values
    ]
    points_df = create_small_df(spark, rows, "features array<double>, kind string")

    def run_clustering():
        model = centroids.Centroids.of_labels(points_df, "kind", width=1)
        return to_sorted_tuples(model.assign(points_df)), to_sorted_tuples(
            model.refine(points_df, width=1, iterations=2)
        )

    single_pass_result = run_clustering()
    monkeypatch.setattr(centroids, "CENTERS_PER_PASS", 2)
    assert run_clustering() == single_pass_result


def create_timestamped_points_df(spark, *groups):
    rows = [([value], second) for value, second, n in groups for _ in range(n)]
    return create_small_df(spark, rows, "features array<double>, second double")


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def archive(data_dir):
    """Return the IDs, labels, and raw and standardized features of complete connection records."""
    table = run_sql(
        data_dir, f"{traffic_sql.WITH_CENTROIDS} FROM points ORDER BY conn_id"
    )
    ids, labels, features = table.to_pydict().values()
    points = np.array(features)
    stdevs = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (
        ids,
        np.array(labels, object),
        points,
        (points - points.mean(axis=0)) / stdevs,
    )
