"""Parsers and writers for space-delimited page lists, link lists, adjacency lists and ranks.

Each parser takes (line_no, line) and adds the parsed columns and a non-null `valid` flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwake.functions.arrays import has_no_nulls
from linkwake.functions.ids import parse_number
from linkwake.operators.ordering import concat_sorted_values


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse the first field as `id`; extra fields are ignored."""
    parsed = lines.withColumn("id", parse_number(F.substring_index("line", " ", 1)))
    return parsed.withColumn("valid", F.col("id").isNotNull())


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Parse the first two fields as `src` and `dst`; extra fields are ignored."""
    fields = F.split("line", " ", 3)
    parsed = lines.withColumns(
        {"src": parse_number(F.get(fields, 0)), "dst": parse_number(F.get(fields, 1))}
    )
    return parsed.withColumn(
        "valid", F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Parse the first field as `id` and the rest as `targets`. A line is valid only if every field is a number."""
    numbers = F.col("numbers")
    return (
        lines.withColumn(
            "numbers", F.transform(F.split(F.rtrim("line"), " "), parse_number)
        )
        .withColumns(
            {
                "id": F.get(numbers, 0),
                "targets": F.slice(numbers, 2, F.array_size(numbers)),
                "valid": F.coalesce(has_no_nulls(numbers), F.lit(False)),
            }
        )
        .drop("numbers")
    )


def format_adjacency_line(source_col: str, targets_col: str) -> Column:
    """Format a source id and an array of targets as `source target target ...`."""
    return F.concat_ws(" ", source_col, F.col(targets_col).cast("array<string>"))


def links_to_adjacency_lines(links: DataFrame) -> DataFrame:
    """Return (page_id, out_degree, line) per source, with targets sorted ascending and duplicates preserved."""
    return concat_sorted_values(links, "src", "dst", " ").select(
        F.col("src").alias("page_id"),
        F.col("values").alias("out_degree"),
        F.concat_ws(" ", "src", "text").alias("line"),
    )


def write_rank_text(ranks: DataFrame, path: str) -> None:
    """Write (id, rank) as `id rank` lines without a header."""
    ranks.select("id", "rank").write.csv(path, sep=" ", header=False)
