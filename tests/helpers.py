"""Helpers for writing small test tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.tables import TABLE_SCHEMAS


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_table_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                conn.register(name, pq.read_table(path))
        return pa.table(conn.sql(statement))


def read_text_lines(folder: Path) -> list[str]:
    """Read all lines from the part files in ``folder``, in filename order."""
    content = b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
    return content.decode().split("\n")[:-1]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _values_match(left: object, right: object) -> bool:
    if not isinstance(left, float) or not isinstance(right, float):
        return left == right
    both_nan = math.isnan(left) and math.isnan(right)
    return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to 9 digits."""
    actual = _strip_timezones(actual_df.toArrow())
    expected = _strip_timezones(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
