"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.feeds import COLUMNS, ORIGIN
from tickgauge.plans.definitions import expand_sql_template

RELATIVE_TOLERANCE = 1e-7
# Z-scores divide a difference of nearly equal prices by a tiny deviation, so they need an absolute tolerance near zero.
SCORE_TOLERANCE = 1e-7
_SCORE_COLUMNS = ("zscore_price", "robust_z", "spread_z")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Expand a SQL template and run it in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(expand_sql_template(sql)).to_arrow_table()


def sql_frame(sql: str, data_dir: str | Path) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, exploding arrays and casting timestamps to naive UTC to match ``sql_frame``."""
    return _flatten_table(df.toArrow()).to_pandas()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples for comparison with handwritten expected values.

    Timestamps become seconds since ``ORIGIN``, floats are rounded to six decimals, and NaN becomes "NaN".
    """

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return (value - ORIGIN).total_seconds()
        if isinstance(value, float):
            return "NaN" if np.isnan(value) else round(value, 6)
        if isinstance(value, dict):
            return tuple(map(normalize, value.values()))
        return list(map(normalize, value)) if isinstance(value, list) else value

    def nulls_first_key(value: object) -> tuple:
        return (
            (1, value, "")
            if isinstance(value, int | float)
            else (0 if value is None else 2, 0, str(value))
        )

    rows = map(normalize, df.select(*columns or ["*"]).toArrow().to_pylist())
    return sorted(rows, key=lambda row: list(map(nulls_first_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Null equals null, NaN equals NaN, and array order matters."""
    left, right = (
        _flatten_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, but expected {right.num_rows}"
    left, right = _sort_table(left), _sort_table(right)
    for name in left.column_names:
        mismatches = np.flatnonzero(~_compare_columns(name, left[name], right[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} of {left.num_rows} rows, first:\n"
            f"  got      {left.take(mismatches[:1]).to_pylist()}\n  expected {right.take(mismatches[:1]).to_pylist()}"
        )


def _compare_columns(
    name: str, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    nulls_match = left.is_null().to_numpy() == right.is_null().to_numpy()
    if not pa.types.is_floating(left.type):
        return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
    atol = SCORE_TOLERANCE if name.endswith(_SCORE_COLUMNS) else 1e-14
    return nulls_match & np.isclose(
        left.to_numpy(), right.to_numpy(), RELATIVE_TOLERANCE, atol, equal_nan=True
    )


def _flatten_table(table: pa.Table) -> pa.Table:
    """Explode arrays into one row per element with its position, and cast timestamps to naive UTC."""
    for name in [field.name for field in table.schema if pa.types.is_list(field.type)]:
        arrays = table[name].combine_chunks()
        parent_indices = pc.list_parent_indices(arrays).to_numpy()
        assert (
            len(np.unique(parent_indices)) == table.num_rows
        ), f"{name} holds empty or null arrays"
        table = table.drop_columns(name).take(parent_indices)
        positions = np.arange(len(parent_indices)) - np.searchsorted(
            parent_indices, parent_indices
        )
        table = table.append_column(f"{name}.position", pa.array(positions))
        for field in arrays.type.value_type:
            table = table.append_column(
                f"{name}.{field.name}", pc.struct_field(arrays.flatten(), field.name)
            )
    target_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(target_fields))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = pa.table(
        {f"c{i}": table[field.name] for i, field in enumerate(sort_fields)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
