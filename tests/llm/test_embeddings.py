import numpy as np
import pytest

from holdfast.llm.embeddings import CosineSearchConfig, find_embedding_components
from holdfast.llm.multi_index import MultiIndex
from holdfast.llm.queries import embedding_duplicates
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def generate_vectors():
    """Generate random pairs above and below the threshold, a dense near-duplicate cluster, and exact duplicates."""
    rng = np.random.default_rng(1)
    bases = rng.standard_normal((700, 33))
    dense_cluster = bases[0] + 0.2 * rng.standard_normal((300, 33))
    return np.vstack(
        [
            bases,
            bases + 0.3 * rng.standard_normal(bases.shape),
            dense_cluster,
            bases[[1] * 50],
        ]
    )


def brute_force_adjacency(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(normalized), dtype=bool)


@pytest.mark.parametrize("visits", [1, 4, 20, 100])
def test_nearest_cells_are_ordered_by_distance(visits):
    points = np.random.default_rng(0).standard_normal((200, 9))
    index = MultiIndex.fit(points, 6)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)[
        :, :visits
    ]
    assert np.array_equal(index.nearest_cells(points, visits), expected)


def test_high_recall_without_false_positives_or_duplicate_edges(spark):
    df = table(spark, enumerate(generate_vectors().tolist()))
    expected = brute_force_adjacency(generate_vectors()).sum(axis=1)
    rows = sorted(
        find_embedding_components(
            df, CosineSearchConfig(cell_rows=4, sample_rows=1_000)
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    assert actual[2:700].sum() >= 0.95 * expected[2:700].sum() > 300


def test_large_cell_split_into_tiles_matches_brute_force(
    spark, nothing_fits_a_broadcast
):
    adjacency = brute_force_adjacency(generate_vectors())
    roots = find_connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    single_cell_config = CosineSearchConfig(cell_rows=9_999, tile_rows=300)
    result_df = find_embedding_components(
        table(spark, enumerate(generate_vectors().tolist())), single_cell_config
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid + invalid),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (22, [1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [2.0, 2.0, 0.1]),
        (25, [1.0] * 5_000),
        (None, [1.0, 1.0]),
    ]
    expected = {vec_id: (0, vec_id, True) for vec_id in (*range(12), 22, 25)}
    expected |= {
        20: (1, 20, True),
        21: (1, 20, False),
        23: (1, 23, True),
        24: (1, 23, False),
    }
    actual = find_embedding_components(table(spark, rows)).collect()
    assert sorted(actual) == sorted((vec_id, *expected[vec_id]) for vec_id in expected)


def test_handles_empty_and_single_vector_input(spark):
    assert find_embedding_components(table(spark, [])).count() == 0
    assert find_embedding_components(table(spark, [(3, [2.0])])).collect() == [
        (3, 0, 3, True)
    ]


def test_embedding_duplicates_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_adjacency(np.array([row.embedding for row in rows])).sum(
        axis=1
    )
    assert [
        row.n_links for row in sorted(embedding_duplicates(spark, small_dir).collect())
    ] == expected.tolist()
