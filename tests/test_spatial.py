"""Test distance joins and connected components against brute-force implementations."""

import numpy as np
import pytest
from faregate.operators.components import connected_components
from tests.support import make_df, collect_sorted_rows

# Centre and standard deviation of each point cluster, in degrees of latitude and longitude.
AREAS = {
    "city": (45.3, -35.2, 0.03, 0.03),
    "equator": (0.0, 0.0, 0.02, 0.02),
    "date line": (-60.0, 180.0, 0.02, 0.04),
    "pole": (89.99, 0.0, 0.02, 120.0),
}
DENSE_AREAS = {
    "square": (45.3, -35.2, 0.0004, 0.0004),
    "door": (45.3047, -35.2, 1e-5, 1e-5),
}


def generate_points(areas: dict, points_per_area: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [
            rng.normal(area[:2], area[2:], (points_per_area, 2))
            for area in areas.values()
        ]
    )
    points[:, 0] = points[:, 0].clip(-90, 90)
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return np.vstack([points, points[::20]])


def make_points_df(spark, points: np.ndarray):
    rows = [(f"{i:05}", *point) for i, point in enumerate(points.tolist())]
    invalid_rows = [
        ("x", None, 1.0),
        ("y", 0.0, 0.0),
        ("z", float("nan"), 1.0),
        ("zz", 91.0, 1.0),
    ]
    schema = "station_complex_id STRING, latitude DOUBLE, longitude DOUBLE"
    return make_df(spark, schema, rows + invalid_rows)


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "star", "random"])
def test_connected_components_across_multiple_tasks(spark, shape):
    num_nodes, rng = 300, np.random.default_rng(5)
    shuffled_nodes = rng.permutation(num_nodes)
    edges = {
        "chain": np.stack([np.arange(1, num_nodes), np.arange(num_nodes - 1)], axis=1),
        "shuffled chain": np.stack([shuffled_nodes[1:], shuffled_nodes[:-1]], axis=1),
        "star": np.stack([np.full(num_nodes, num_nodes - 1), shuffled_nodes], axis=1),
        "random": rng.integers(num_nodes, size=(200, 2)),
    }[shape]
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    adjacency[*edges.T] = True
    expected_labels = reference_connected_components(adjacency | adjacency.T)
    edges_df = make_df(spark, "a BIGINT, b BIGINT", edges.tolist())
    components_df = connected_components(edges_df, edges_per_task=80)
    assert collect_sorted_rows(components_df) == [
        (node, expected_labels[node]) for node in np.unique(edges)
    ]
