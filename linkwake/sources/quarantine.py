"""Split rows into accepted and quarantined sets and persist both."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame
    quarantined_count: int


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    path: str,
    accepted_cols: Sequence[str],
    quarantined_cols: Sequence[str],
) -> QuarantineResult:
    """Write the tables `side=accepted` and `side=quarantined` under `path`, each with its own columns filled.

    Both are written, and the quarantine is counted, in one pass, so a costly parse in `rows` runs once.
    """
    spark = df.sparkSession
    is_accepted = F.col("side") == "accepted"

    def project_column(name: str) -> Column:
        if name in accepted_cols and name in quarantined_cols:
            return F.col(name)
        return F.when(
            is_accepted if name in accepted_cols else ~is_accepted, F.col(name)
        ).alias(name)

    labeled_df = df.withColumn(
        "side", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    labeled_df = labeled_df.select(
        *(
            project_column(name)
            for name in dict.fromkeys([*accepted_cols, *quarantined_cols])
        ),
        "side"
    )
    observation = Observation()
    labeled_df.observe(
        observation, F.count_if(~is_accepted).alias("rows")
    ).write.partitionBy("side").parquet(path)
    quarantined_count = observation.get["rows"]
    log.info("set aside %d rows in %s", quarantined_count, path)

    stored_df = spark.read.schema(labeled_df.schema).parquet(path)
    return QuarantineResult(
        stored_df.filter(is_accepted).select(*accepted_cols),
        stored_df.filter(~is_accepted).select(*quarantined_cols),
        quarantined_count,
    )
