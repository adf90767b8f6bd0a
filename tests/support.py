"""Shared test helpers."""

import math
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from unittest.mock import patch

import duckdb
import numpy as np
from pyspark.errors import StreamingQueryException

from threadtone import catalog
from threadtone.operators.joins import ROWS_PER_SALT_BUCKET_SETTING
from threadtone.sources.files import Files
from threadtone.sources.schemas import TABLES

# Make small inputs exercise the large-table code paths: disable broadcast joins and salt join keys.
CLUSTER_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SALT_BUCKET_SETTING: "10",
}


def get_queries_with_reference_sql():
    """Return ``{name: (function, sql)}`` for queries with DuckDB SQL in a sibling module."""
    queries = {}
    for name, query in catalog.discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            queries[name] = query, getattr(import_module(sql_module), name.upper())
    return queries


def run_sql(archive_dir, sql):
    """Run DuckDB SQL against an archive's tables and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{archive_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, archive_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(archive_dir, sql)
    assert actual.column_names == expected.column_names, expected.column_names
    type_ids = [
        [dtype.id for dtype in table.schema.types] for table in (actual, expected)
    ]
    assert type_ids[0] == type_ids[1], expected.schema
    assert_same_rows(
        *([row.values() for row in t.to_pylist()] for t in (actual, expected))
    )


def brute_force_auc(scores, labels):
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels) == 1
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean((margins > 0) + (margins == 0) / 2)) if margins.size else None


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commits():
    """Fail the job on the first attempt of each commit, after its data files are written.

    Yields a function that retries a job until it succeeds and returns the job's result.
    """
    attempted_paths = set()
    original_create_text = Files.create_text

    def fail_first_attempt(files, path, text):
        if path not in attempted_paths:
            attempted_paths.add(path)
            raise SimulatedJobFailure(path)
        original_create_text(files, path, text)

    def retry_until_success(job):
        while True:
            n_prior_failures = len(attempted_paths)
            try:
                result = job()
            except (SimulatedJobFailure, StreamingQueryException):
                if len(attempted_paths) == n_prior_failures:
                    raise
            else:
                assert attempted_paths, "the job committed nothing"
                return result

    with patch.object(Files, "create_text", fail_first_attempt):
        yield retry_until_success
