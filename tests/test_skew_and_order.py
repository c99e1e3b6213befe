"""Tests that skew-aware operators match their standard Spark equivalents and actually split hot keys."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkwake.operators.graph.messaging import open_graph
from linkwake.operators.ordering import (
    preceding_max,
    concat_sorted_values,
    running_sum,
    with_position,
    with_running,
)
from linkwake.operators.skew import skew_join
from linkwake.session import overridden
from linkwake.sources.scratch import materialize


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: key 0 has about half the rows, a few keys have dozens and many have one."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 400 THEN id % 7 ELSE id END AS key"
    )
    columns = [key_expr, "(id * 37) % 601 AS at", "nullif(id % 5, 0) AS value"]
    return materialize(spark.range(0, 600, numPartitions=4).selectExpr(*columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, rows, how, as_if_large):
    right = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (99, "d"), (None, "e")],
        "value BIGINT, label STRING",
    )
    assert Counter(skew_join(rows, right, "value", how).collect()) == Counter(
        rows.join(right, "value", how).collect()
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skew_join_matches_standard_join_with_large_right_side(spark, rows, how):
    right = spark.range(3, 100_000).selectExpr("id AS value", "-id AS label")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": 100_000}):
        joined = skew_join(rows, right, "value", how)
        assert Counter(joined.collect()) == Counter(
            rows.join(right, "value", how).collect()
        )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = materialize(
        spark.range(0, 3000, numPartitions=12).selectExpr("7L AS key")
    )
    joined = skew_join(duplicates, spark.range(10).toDF("key"), "key")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and len(partition_sizes) == 3


@pytest.mark.parametrize("by", [(), ("key",)])
def test_with_position_matches_row_number(rows, by, either_size):
    expected = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("at")))
    )
    assert Counter(with_position(rows, [F.desc("at")], by).collect()) == Counter(
        expected.collect()
    )


@pytest.mark.parametrize("by", [(), ("key",)])
def test_running_aggregates_match_window_functions(rows, by, either_size):
    window = Window.partitionBy(*by).orderBy("at")
    row_struct = F.struct("at", "value")
    expected = rows.withColumns(
        {
            "total": F.sum("value").over(window),
            "previous": F.lag(row_struct).over(window),
        }
    )
    actual = with_running(
        rows,
        ["at"],
        by,
        total=running_sum(F.col("value")),
        previous=preceding_max(row_struct),
    )
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_concat_sorted_values_includes_all_values_in_numeric_order(rows, either_size):
    numbers = rows.selectExpr("key", "at DIV 3 - 50 AS number")
    groups = {
        key: sorted(values)
        for key, values in numbers.groupBy("key")
        .agg(F.collect_list("number"))
        .collect()
    }
    expected = {
        (key, len(values), ",".join(map(str, values))) for key, values in groups.items()
    }
    assert (
        set(concat_sorted_values(numbers, "key", "number", ",").collect()) == expected
    )


def test_hub_adjacency_is_chunked_without_losing_messages(spark, rows, as_if_large):
    edges = rows.selectExpr("key AS src", "at % 3 AS dst")
    degrees = Counter(src for src, _ in edges.collect())
    with open_graph(edges) as graph:
        assert graph.hub_chunks.agg(F.max(F.size("targets"))).first()[0] < 20
        messages = graph.send(
            spark.range(600), sender=F.col("id"), degree=F.col("out_degree")
        ).collect()
    assert Counter(messages) == Counter(
        (dst, src, degrees[src]) for src, dst in edges.collect()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
