"""Near-duplicate detection with an exact Jaccard self-join on word shingles, implemented as a metric-space join.

Pivots cannot separate unrelated documents, which are all at distance 1 from every pivot. Instead of treating the
whole corpus as one region, the join therefore starts from candidate components that no link can cross:

1. Documents with identical shingle sets are deduplicated into one set.
2. Prefix filtering: with shingles ordered rarest first, two linked sets must share a prefix shingle (Bayardo, Ma and
   Srikant 2007). Sets connected through such shingles form a candidate component. This step neither enumerates nor
   verifies pairs.
3. `metric_join` finds all links within each component, using Voronoi regions and triangle-inequality windows.
"""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwake.llm.batches import columns_except, run_starts
from linkwake.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    CountFn,
    materialize_and_release_shuffles,
)
from linkwake.llm.metric_join import SLICE_SETS, join_regions
from linkwake.llm.voronoi import Geometry
from linkwake.llm.words import split_words
from linkwake.operators.graph.components import connected_components
from linkwake.operators.skew import skew_join, split_hot_keys
from linkwake.sources.scratch import materialize

# One row per distinct set in a block. `elements` and the prefix shingles (`leading`) are null if the set cannot link.
_PROFILE_SCHEMA = (
    "first_id BIGINT, doc_ids ARRAY<BIGINT>, digest BINARY, size BIGINT, elements BINARY, "
    "unshared BIGINT, leading ARRAY<BIGINT>"
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: doc_id, n_shingles, component_id and n_links.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set of 64-bit hashes
    of its shingles of `shingle_words` words; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is greater than or equal to `threshold`. `component_id` is the smallest id in the connected
    component, and `n_links` counts directly linked documents, including exact duplicates. Disabling `count_links`
    omits that column and skips most comparisons within large near-duplicate clusters. `block_bytes` and `slice_sets`
    limit the work per task and do not affect the result.

    Null or blank texts have an empty set and no links. Long texts are not truncated. Rows with a null id are dropped,
    and duplicate ids resolve to the lexicographically greatest text. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle needs at least one word"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = _deduplicate_hot_ids(
        docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    )
    profiles = materialize_and_release_shuffles(
        _profiles(
            texts, Blocks.sized_for(texts, block_bytes), similarity, shingle_words
        )
    )
    distinct_sets = materialize(
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("first_id").alias("set_id"), F.sum(F.size("doc_ids")).alias("copies")
        )
    )
    candidates = profiles.where("unshared IS NOT NULL").withColumnRenamed(
        "first_id", "set_id"
    )
    candidates = candidates.drop("digest").join(distinct_sets.drop("digest"), "set_id")

    candidate_components = _find_components(
        materialize_and_release_shuffles(_build_candidate_edges(candidates, similarity))
    ).where("members > 1")
    members = candidates.join(candidate_components, "set_id").selectExpr(
        "STRING(component_id) AS region", "set_id", "copies", "size", "elements"
    )
    links = materialize_and_release_shuffles(
        join_regions(
            materialize_and_release_shuffles(members),
            Geometry(similarity, count_links),
            slice_sets,
        )
    )

    linked_sets = _find_components(
        links.selectExpr("set_id AS src", "peer AS dst")
    ).join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id")
    set_components = distinct_sets.join(linked_sets, "set_id", "left")
    result = (
        skew_join(
            profiles.select("first_id", "doc_ids", "digest", "size"),
            set_components,
            "digest",
            "left",
        )
        .withColumn("doc_id", F.explode("doc_ids"))
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, set_id, doc_id) AS component_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns.

    Rows that share an id are deduplicated to one with the lexicographically greatest text. Rows with a null id or no
    words are never treated as near-duplicates.
    """
    components = jaccard_join(docs, threshold, shingle_words, count_links=False)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct(*columns_except(docs)).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    deduplicated = (
        keyed_docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def _deduplicate_hot_ids(texts: DataFrame) -> DataFrame:
    """Deduplicate ids with too many rows for one block before the shuffle. Other ids are deduplicated per block."""
    regular_rows, hot_rows = split_hot_keys(texts, ["doc_id"])
    return (
        regular_rows
        if hot_rows is None
        else regular_rows.union(
            materialize(hot_rows.groupBy("doc_id").agg(F.max("text")))
        )
    )


def _profiles(
    docs: DataFrame, blocks: Blocks, similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return each block's distinct shingle sets, along with their prefix shingles that also occur in other sets."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PROFILE_SCHEMA))

    def extract_shingles(block: pa.Table) -> np.ndarray:
        return np.frombuffer(
            b"".join(_group_ids_by_shingle_set(block, shingle_words)), np.uint64
        )

    def profile_block(block: pa.Table, count_fn: CountFn) -> pa.Table:
        ids_by_set = _group_ids_by_shingle_set(block, shingle_words)
        _, frequencies = count_fn(np.frombuffer(b"".join(ids_by_set), np.uint64))
        rows, start = [], 0
        for elements, ids in ids_by_set.items():
            shingles = np.frombuffer(elements, np.int64)
            size = len(shingles)
            set_frequencies = frequencies[start : start + size]
            start = start + size
            row = {
                "first_id": ids[0],
                "doc_ids": ids,
                "digest": xxhash.xxh3_128_digest(elements),
                "size": size,
            }
            prefix_length = size - math.ceil(similarity * size) + 1
            num_unshared = np.count_nonzero(set_frequencies == 1)
            if size and num_unshared < prefix_length:
                prefix_shingles = shingles[
                    np.argsort(set_frequencies, kind="stable")[
                        num_unshared:prefix_length
                    ]
                ]
                row |= {
                    "elements": elements,
                    "unshared": num_unshared,
                    "leading": prefix_shingles,
                }
            rows.append(row)
        return pa.Table.from_pylist(rows, arrow_schema)

    return blocks.apply_with_counts(
        docs, extract_shingles, profile_block, _PROFILE_SCHEMA
    )


def _group_ids_by_shingle_set(
    block: pa.Table, shingle_words: int
) -> dict[bytes, list[int]]:
    """Map each shingle set in a block, serialized as the bytes of a sorted array, to its sorted document ids."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.take(run_starts(block["doc_id"].to_numpy()))
    words = split_words(block["text"], lower=True)
    ids_by_set = defaultdict(list)
    for doc_id, first_word, word_count in zip(
        block["doc_id"].to_pylist(), words.bounds.tolist(), words.counts.tolist()
    ):
        shingle_size = max(min(word_count, shingle_words), 1)
        shingles = np.sort(
            words.fingerprints(
                np.arange(first_word, first_word + word_count - shingle_size + 1),
                shingle_size,
            )
        )
        ids_by_set[shingles[run_starts(shingles)].tobytes()].append(doc_id)
    return ids_by_set


def _build_candidate_edges(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Build edges (src, dst) from each set to the smallest set id indexed under each of its prefix shingles.

    A positional filter skips a shingle when too few shingles follow it to reach the required overlap, even with the
    smallest set indexed under it. This separates pages that share a template but are not near-duplicates.
    """
    prefixes = materialize(candidates.select("set_id", "size", "unshared", "leading"))
    postings = prefixes.select(
        "set_id", "size", "unshared", F.posexplode("leading").alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("dst"),
        F.min("size").alias("smallest"),
        F.count("*").alias("holders"),
    )
    remaining = F.col("size") - F.col("unshared") - F.col("place")
    p, q = similarity.as_integer_ratio()
    probes = postings.select(
        "shingle",
        "set_id",
        ((p + q) * remaining - p * F.col("size")).alias("allowance"),
    )
    return (
        skew_join(
            probes,
            materialize(shingle_stats.where("holders > 1").drop("holders")),
            "shingle",
        )
        .where(p * F.col("smallest") <= F.col("allowance"))
        .where("set_id != dst")
        .selectExpr("set_id AS src", "dst")
        .distinct()
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, returning (set_id, component_id, members) for each set in `edges`."""
    vertices = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
    return connected_components(vertices, edges).selectExpr(
        "id AS set_id", "component_id", "size AS members"
    )
