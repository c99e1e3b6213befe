import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkwake.llm import queries
from linkwake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import uses_python_udf, read_table_rows


def make_mixed_source_df(spark, n_rows):
    source = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 1700 THEN NULL WHEN id < 1750 THEN '' ELSE STRING(id % 5) END"
    return spark.range(n_rows).selectExpr("id AS doc_id", f"{source} AS source")


def assert_balanced_and_gapless(rows, n_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_preserve_source_distribution(spark, either_size):
    rows = assign_shards(make_mixed_source_df(spark, 3001), 7).collect()
    assert_balanced_and_gapless(rows, 7)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) <= 3
            for shard in range(7)
        )


def test_assignment_depends_on_seed_not_partitioning(spark):
    docs = make_mixed_source_df(spark, 2000)
    baseline = set(assign_shards(docs, 4).collect())
    assert set(assign_shards(docs.repartition(5), 4).collect()) == baseline
    assert len(set(assign_shards(docs, 4, seed=1).collect()) & baseline) < 20


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, None)] * 3 + [(1, "a", "")] * 2 + [(2, "a", "x" * 100_000)]],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("shard", "slot", "rank", "row", "cell", "stratum")
    }
    result = assign_shards(docs.withColumns(conflicting_columns), 16).collect()
    assert Counter(row[:7] for row in result) == Counter(
        row + ("mine",) * 4 for row in rows
    )
    assert_balanced_and_gapless(result, 16)


def test_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_mixed_source_df(spark, 500), 2),
        f"{tmp_path}/shards",
        rows_per_file=100,
    )
    files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    assert len(files) == 3
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(250))


def test_shard_manifest_matches_documents(spark, small_dir):
    manifest = queries.shard_manifest(spark, small_dir)
    assert not uses_python_udf(manifest)
    rows = manifest.collect()
    assert_balanced_and_gapless(rows, 16)
    encoded = {
        doc_id: (text or "").encode()
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    assert {row[:4] for row in rows} == {
        (i, len(text) + 1, zlib.crc32(text), "rows") for i, text in encoded.items()
    }
