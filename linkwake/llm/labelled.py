"""Sample a bounded number of labels for a broadcast join with their documents, so that no text is shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwake.sources.scratch import materialize, materialize_with_count


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows by a hash of `doc_id` and add a broadcast hint. Expects distinct ids."""
    sample, count = materialize_with_count(labels.filter("doc_id IS NOT NULL"))
    if count > limit:
        # Pre-filter so the exact top-k does not collect `limit` rows from every task.
        hash_fraction = F.shiftrightunsigned(
            F.xxhash64(F.lit("label sample"), "doc_id"), 11
        ) / float(1 << 53)
        sample = materialize(
            sample.filter(hash_fraction < (2 * limit + 100) / count)
            .orderBy(hash_fraction, "doc_id")
            .limit(limit)
        )
    return F.broadcast(sample)
