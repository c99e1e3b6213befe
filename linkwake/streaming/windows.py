"""Windowed rankings that handle arbitrarily late data.

Counts per window and key grow with the input, so they are stored in a table rather than Spark's state store. Each
micro-batch appends its partial aggregates and recomputes rankings only for the affected windows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwake.functions.times import add_micros
from linkwake.operators.skew import skew_join
from linkwake.sources.scratch import materialize
from linkwake.sources.tables import HistoryTable, KeyedTable, keep_latest_by_key


class WindowRanking:
    """Persisted per-window rankings, computed from partial aggregates per time `slot`.

    A window covers the slots at `offsets` microseconds from its start. `rank` receives the partial aggregates
    with `window_start` and `offset` columns added, and returns a small number of rows per window_start.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partial_schema: str,
        ranked_schema: str,
        rank: Callable[[DataFrame], DataFrame],
        offsets: Sequence[int] = (0,),
    ):
        self._partials = HistoryTable(
            spark, f"{path}/partials", f"slot TIMESTAMP, {partial_schema}", "slot"
        )
        rankings_schema = (
            f"window_start TIMESTAMP, ranked ARRAY<STRUCT<{ranked_schema}>>"
        )
        self._rankings = KeyedTable(
            spark,
            f"{path}/rankings",
            rankings_schema,
            keep_latest_by_key(["window_start"]),
        )
        self._rank = rank
        self._offsets = offsets

    def update(self, partials: DataFrame, batch_id: str) -> None:
        """Append a micro-batch's partial aggregates and upsert the rankings of the affected windows."""
        windowed = self._in_windows(self._partials.append(partials, batch_id))
        history = self._partials.earlier_rows_near(
            batch_id, margin=max(self._offsets) - min(self._offsets)
        )
        if history is not None:
            affected_windows = materialize(windowed.select("window_start").distinct())
            windowed = windowed.unionByName(
                skew_join(
                    self._in_windows(history),
                    affected_windows,
                    "window_start",
                    "left_semi",
                )
            )
        ranked = self._rank(windowed)
        entry = F.struct(*(name for name in ranked.columns if name != "window_start"))
        rankings = ranked.groupBy("window_start").agg(
            F.collect_list(entry).alias("ranked")
        )
        self._rankings.upsert(rankings, batch_id, unique=True)

    def read(self) -> DataFrame:
        """Return the rankings of all windows as (window_start, ranked columns) rows."""
        return self._rankings.read().select("window_start", F.inline("ranked"))

    def _in_windows(self, partials: DataFrame) -> DataFrame:
        offsets = F.array(*(F.lit(offset).cast("bigint") for offset in self._offsets))
        exploded = partials.withColumn("offset", F.explode(offsets))
        return exploded.withColumn("window_start", add_micros("slot", -F.col("offset")))
