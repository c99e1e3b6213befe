"""Running SQL over input tables and comparing results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}')")
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, sql))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows with times as epoch microseconds, ordered by their columns that are not floating-point."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    exact = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(row[i] is not None, row[i]) for i in exact])


def assert_matches_sql(
    result, data_dir: str, sql: str, free: tuple[str, ...] = ()
) -> None:
    """The same columns and rows, apart from the `free` columns, whose values the job may choose."""
    actual, expected = result.drop(*free).toArrow(), run_sql(data_dir, sql)
    expected = expected.select(
        [name for name in expected.column_names if name not in free]
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        close = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-14) if isinstance(v, float) else v
            for v in wanted
        )
        assert got == close, f"{got} instead of {wanted}"
