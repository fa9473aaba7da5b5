"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barsmith.settings import BROADCAST_BYTES, SKEWED_GROUP_ROWS, SMALL_INPUT_BYTES
from barsmith.sources.schemas import SCHEMAS

# Force small test tables to use the query plans for large, skewed inputs.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES.key: -1,
    SMALL_INPUT_BYTES.key: -1,
    SKEWED_GROUP_ROWS.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_ts = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def make_session(exchange: str, date: str, *times: str) -> tuple:
    """Build a sessions row from four boundaries, each a time on ``date`` or a full timestamp."""
    times = times or ("08:00", "09:15", "15:30", "17:00")
    return (
        exchange,
        day(date),
        *(parse_ts(time if " " in time else f"{date} {time}") for time in times),
    )


def make_tick(
    symbol: str,
    ts: str,
    seq: int,
    price: float | None,
    size: float | None = 1.0,
    recv: str = "",
) -> tuple:
    return (
        symbol,
        symbol.partition(":")[0],
        parse_ts(ts),
        seq,
        price,
        size,
        parse_ts(recv or ts),
    )


def make_download(
    symbol: str, code: str, bars: list[tuple], when: str = "2030-01-01", number: int = 1
) -> list[tuple]:
    """Build saved bar rows from (datetime, close) or (datetime, open, high, low, close, volume)."""
    exchange = symbol.partition(":")[0]
    return [
        (
            symbol,
            exchange,
            code,
            ts,
            *(values if values[1:] else [*values * 4, 1.0]),
            number,
            pos,
            parse_ts(when),
        )
        for pos, (ts, *values) in enumerate(bars)
    ]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema, padding short rows with nulls."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to the named table in a market folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".landing")
    (table_dir / ".landing").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    )


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a market folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected = df.selectExpr(*columns) if columns else df
    return [
        tuple(row)
        for row in selected.orderBy(*range(1, len(selected.columns) + 1)).collect()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def physical_plan(df: DataFrame) -> str:
    """Return the untruncated output of ``explain``."""
    explain_conf = {
        "spark.sql.maxMetadataStringLength": 10_000,
        "spark.sql.debug.maxToStringFields": 999,
    }
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
