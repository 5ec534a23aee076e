"""Tests for k-means against synthetic clusters and a brute-force multi-start reference."""

import numpy as np
import pyarrow as pa
import pytest
from panelflow.queries import analysis, analysis_sql
from panelflow.sources.tables import create_literal_df
from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql


def make_1d_points(spark, x_by_code):
    return create_literal_df(spark, list(x_by_code.items()), "code string, x double")


@pytest.fixture(scope="module")
def scores(medium_tables):
    rows = sorted(run_sql(analysis_sql.STANDARDIZE_FEATURES, medium_tables)[1])
    return np.array([row[1:] for row in rows])


def test_elbow_curve_inertia_is_near_optimal(spark, medium_tables, scores):
    curve = collect_sorted_rows(analysis.kmeans_elbow(spark, medium_tables))
    assert [row[:2] for row in curve] == [(k, len(scores)) for k in range(2, 7)]
    for k, _, inertia in curve:
        assert inertia == pytest.approx(
            brute_force.best_kmeans_inertia(scores, k), rel=0.02
        )


def test_countries_are_assigned_to_nearest_centroid(spark, medium_tables, scores):
    assignments = (
        analysis.kmeans_assign(spark, medium_tables).toPandas().sort_values("code")
    )
    labels = assignments.cluster.to_numpy()
    centroids = np.array([scores[labels == label].mean(axis=0) for label in range(3)])
    distances = np.linalg.norm(scores[:, None] - centroids, axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(labels)), labels]
    )
    assert (assignments.distance <= distances.min(axis=1) + 0.02).all()

    features = ["inflow_per_1000", "outflow_per_1000", "gdp", "unemployment"]
    expected = [
        (
            int(label),
            len(group),
            group.code.min(),
            *group[features].mean().tolist(),
            len(scores),
        )
        for label, group in assignments.groupby("cluster")
    ]
    assert_same_rows(analysis.cluster_profile(spark, medium_tables).collect(), expected)
