"""Latent semantic search: queries and documents are compared in the space of the index's leading singular vectors.

The space is found by randomised subspace iteration (Halko, Martinsson and Tropp 2011). Only square matrices of the
size of the space leave the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.operators.models.term_matrix import open_term_matrix, weighted_sums
from linkwake.operators.ordering import top_per_group
from linkwake.operators.skew import skew_join
from linkwake.operators.text.index import TermIndex
from linkwake.operators.text.search import SCORE_DECIMALS
from linkwake.sources.scratch import materialize, materialize_with_count

_OVERSAMPLING_DIMENSIONS = 8
# Bounds what is sent to the tasks at a time. More queries take more passes over the document vectors.
_QUERIES_PER_PASS = 2_000
# Directions and vectors this much weaker than the strongest are rounding noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LatentSpace:
    """The coordinates of terms (term, *dimensions) and of documents (line_no, *dimensions)."""

    terms: DataFrame
    documents: DataFrame
    dimensions: Sequence[str]


def fit_latent_space(
    index: TermIndex, dimensions: int = 16, power_iterations: int = 3
) -> LatentSpace:
    """The space in which the documents vary most. Terms that occur together lie close in it."""
    probes = [f"p{i}" for i in range(dimensions + _OVERSAMPLING_DIMENSIONS)]
    names = [f"d{i}" for i in range(dimensions)]
    with open_term_matrix(index) as matrix:
        noise = (f"hash(term, '{name}') / pow(2, 31) AS {name}" for name in probes)
        basis = index.vocabulary.selectExpr("term", *noise)
        for _ in range(max(power_iterations, 1)):
            stretched = materialize(
                matrix.per_term(matrix.per_document(basis, probes), probes)
            )
            # Left alone, all probes would turn towards the strongest direction until rounding hides the others.
            straighten = _orthonormalization_matrix(_gram_matrix(stretched, probes))
            basis = materialize(
                _rotate_vectors(stretched, "term", probes, straighten, probes)
            )
        projected = materialize(matrix.per_document(basis, probes))
    rotation = np.linalg.eigh(_gram_matrix(projected, probes)).eigenvectors[:, ::-1][
        :, :dimensions
    ]
    return LatentSpace(
        _rotate_vectors(basis, "term", probes, rotation, names),
        _rotate_vectors(projected, "line_no", probes, rotation, names),
        names,
    )


def latent_search(space: LatentSpace, vectors: DataFrame, count: int = 50) -> DataFrame:
    """(query_id, position, line_no, similarity): the documents nearest by cosine to each (query_id, term, weight)."""
    placed = (
        skew_join(vectors, space.terms, "term")
        .groupBy("query_id")
        .agg(*weighted_sums(space.dimensions))
    )
    queries, query_count = materialize_with_count(placed)
    passes = query_count // _QUERIES_PER_PASS + 1
    pass_no = F.pmod(F.xxhash64("query_id"), F.lit(passes))

    def answer_pass(number: int) -> DataFrame:
        candidates = _top_k_per_block(
            space, queries.filter(pass_no == number).toArrow(), count
        ).filter("similarity > 0")
        return materialize(
            top_per_group(
                candidates, ["query_id"], [F.desc("similarity"), "line_no"], count
            )
        )

    answers = reduce(DataFrame.union, map(answer_pass, range(passes)))
    return answers.select("query_id", "position", "line_no", "similarity")


def _orthonormalization_matrix(gram: np.ndarray) -> np.ndarray:
    """The matrix that makes columns with these inner products orthonormal, or zero where they have no more to span."""
    strengths, axes = np.linalg.eigh(gram)
    return axes / np.sqrt(
        np.where(strengths > _EPSILON * strengths.max(), strengths, np.inf)
    )


def _gram_matrix(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    def partial_products(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            values = _as_matrix(block, columns)
            yield pa.record_batch(
                {
                    "cell": np.arange(len(columns) ** 2),
                    "product": (values.T @ values).ravel(),
                }
            )

    partials = rows.select(*columns).mapInArrow(
        partial_products, "cell BIGINT, product DOUBLE"
    )
    gram = np.zeros((len(columns), len(columns)))
    for cell, product in partials.groupBy("cell").sum("product").collect():
        gram.flat[cell] = product
    return gram


def _rotate_vectors(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    rotation: np.ndarray,
    names: Sequence[str],
) -> DataFrame:
    def rotate(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield pa.record_batch(
                [block[key], *(_as_matrix(block, columns) @ rotation).T],
                names=[key, *names],
            )

    schema = ", ".join(
        [f"{key} {dict(rows.dtypes)[key]}", *(f"{name} DOUBLE" for name in names)]
    )
    return rows.mapInArrow(rotate, schema)


def _top_k_per_block(space: LatentSpace, queries: pa.Table, count: int) -> DataFrame:
    """For every block of documents, its `count` best for each query."""
    dimensions = space.dimensions
    query_ids = queries["query_id"].to_numpy()
    directions = _normalize_rows(_as_matrix(queries, dimensions))

    def best_of_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            ordered = block.sort_by("line_no")
            cosines = (
                directions @ _normalize_rows(_as_matrix(ordered, dimensions)).T
            ).round(SCORE_DECIMALS)
            best = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, best.shape[1]),
                    "line_no": ordered["line_no"].to_numpy()[best].ravel(),
                    "similarity": np.take_along_axis(cosines, best, axis=1).ravel(),
                }
            )

    return space.documents.mapInArrow(
        best_of_blocks, "query_id BIGINT, line_no BIGINT, similarity DOUBLE"
    )


def _as_matrix(block: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([block[name].to_numpy() for name in columns])


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    squared = (values * values).sum(axis=1, keepdims=True)
    return np.divide(
        values, np.sqrt(squared), out=np.zeros_like(values), where=squared > _EPSILON
    )
