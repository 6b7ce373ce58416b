"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from barsieve.catalog import JOBS
from barsieve.plans.indicators import sql as indicators_sql
from barsieve.plans.ingest import sql as ingest_sql
from barsieve.plans.models import sql as models_sql
from barsieve.plans.quality import sql as quality_sql
from barsieve.plans.quotes import sql as quotes_sql
from barsieve.plans.research import sql as research_sql
from barsieve.plans.screens import sql as screens_sql
from barsieve.sources.inputs import SCHEMAS
from barsieve.streaming import sql as streaming_sql

SQL_MODULES = (
    indicators_sql,
    ingest_sql,
    models_sql,
    quality_sql,
    quotes_sql,
    research_sql,
    screens_sql,
    streaming_sql,
)

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in SQL_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
} | {
    "stored_equity_screen": screens_sql.EQUITY_SCREEN_SQL,
    "stream_equity_screen": screens_sql.EQUITY_SCREEN_SQL,
    "stream_crypto_screen": screens_sql.CRYPTO_SCREEN_SQL,
}


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_utc_arrow(df):
    """Convert a Spark DataFrame to an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_close(actual, expected, atol=1e-9):
    float_arrays = (np.array(values, dtype=float) for values in (actual, expected))
    np.testing.assert_allclose(*float_arrays, rtol=1e-9, atol=atol)


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert [actual_row[c] for c in exact_cols] == [
                expected_row[c] for c in exact_cols
            ]
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_vals = actual[name].to_numpy()
        expected_vals = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_vals, expected_vals, rtol=1e-9, atol=1e-9, err_msg=name
        )


def assert_matches_sql(spark, name, folder, **options):
    """Assert that a job matches its reference SQL on the same inputs, and return the job's rows."""
    actual = to_utc_arrow(JOBS[name](spark, str(folder), **options))
    assert_same_rows(actual, run_sql(STATEMENTS[name], folder))
    return actual


def collect_rows(df, *sort_cols):
    """Collect a DataFrame as tuples, sorted by `sort_cols` (all columns by default)."""
    table = to_utc_arrow(df.orderBy(*(sort_cols or df.columns)))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_column(df, name, *sort_cols):
    """Collect one column as a list, sorted by `sort_cols` (`ts` by default)."""
    return to_utc_arrow(df.orderBy(*(sort_cols or ["ts"])).select(name))[
        name
    ].to_pylist()


def assert_rows_are(df, expected):
    """Assert that `df` contains exactly the `expected` tuples, in any order.

    `expected` must be non-empty. Its NaN and NaT values are treated as null.
    """
    actual = to_utc_arrow(df)
    columns = zip(zip(*expected), actual.schema.types, strict=True)
    arrays = [pa.array(values, dtype, from_pandas=True) for values, dtype in columns]
    assert_same_rows(actual, pa.table(arrays, actual.column_names))
