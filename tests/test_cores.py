"""Test that k-core shuffle volume per iteration scales with the changed vertices rather than graph size."""

from itertools import combinations, pairwise

from linkwake.operators.graph.cores import core_numbers
from linkwake.sources.scratch import materialize
from tests.measuring import count_shuffled_rows


def test_extra_iterations_do_not_shuffle_converged_vertices(spark, as_if_large):
    clique_edges = [
        pair
        for start in range(0, 2000, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]

    def measure_shuffle(path_length):
        """Count shuffled rows with a path attached to the graph. Each iteration peels one vertex off the path."""
        edges = [*clique_edges, *pairwise(range(-path_length, 1))]
        edges_df = materialize(
            spark.createDataFrame(edges, "src BIGINT, dst BIGINT").coalesce(1)
        )
        cores = {}
        shuffled_rows = count_shuffled_rows(
            spark, lambda: cores.update(core_numbers(edges_df).collect())
        )
        assert cores == {
            vertex: 1 if vertex < 0 else 3 for vertex in range(-path_length, 2000)
        }
        return shuffled_rows

    assert 0 < measure_shuffle(8) - measure_shuffle(2) < 2000
