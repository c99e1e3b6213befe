"""Compare corpus jobs that produce exact results with their reference SQL queries."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkwake.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, random_words

SQL_BY_JOB = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.contamination_report: queries_sql.CONTAMINATION_REPORT,
    queries.repeated_passage_report: queries_sql.REPEATED_PASSAGE_REPORT,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    """Write synthetic duplicate and edge-case documents, plus benchmark items with short texts or duplicate/null IDs."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    base = random_words(rng, 200)
    texts = (
        [
            " ".join(apply_random_edits(rng, base, n_edits))
            for n_edits in (0, 0, 1, 3, 5, 8, 20)
        ]
        + EDGE_CASE_TEXTS * 2
        + ["ONE, one"]
    )
    items = [
        " ".join(base[10:40]),
        " ".join(base[100:104]),
        "One!",
        " ".join(base[150:163]),
        None,
        "...",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts), 0, -1), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [10, 9, 9, None, 3, 4], "text": items}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_jobs_match_reference_sql(side_by_side, small_dir, odd_corpus_dir, job, tables):
    def check(spark, job, tables):
        data_dir = small_dir if tables == "sample" else odd_corpus_dir
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    side_by_side(check)
