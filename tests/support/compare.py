"""Assertion helpers for comparing results, ignoring row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support.tables import SCHEMAS
from tillhouse.statements import load_sql_statements


def _mask_floats(value):
    """Return a hashable form of the value with each float replaced by a placeholder."""
    if isinstance(value, dict):
        value = sorted(value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_mask_floats, value))
    return float if isinstance(value, float) else value


def _group_floats_by_masked_row(
    rows: Iterable[tuple],
) -> dict[tuple, list[list[float]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[_mask_floats(row)].append(
            [value for value in row if isinstance(value, float)]
        )
    return groups


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a relative tolerance of 1e-10."""
    actual_groups = _group_floats_by_masked_row(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_groups = _group_floats_by_masked_row(expected)
    unexpected = sorted(
        (
            row
            for row in actual_groups
            if len(actual_groups[row]) > len(expected_groups.get(row, []))
        ),
        key=repr,
    )
    missing = sorted(
        (
            row
            for row in expected_groups
            if len(expected_groups[row]) > len(actual_groups.get(row, []))
        ),
        key=repr,
    )
    assert not (unexpected or missing), (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]!r:.1500}; "
        f"{len(missing)} of {len(expected_groups)} missing, such as {missing[:3]!r:.1500}"
    )
    for row, expected_floats in expected_groups.items():
        for actual_value, expected_value in zip(
            chain(*sorted(actual_groups[row])), chain(*sorted(expected_floats))
        ):
            assert math.isclose(
                actual_value, expected_value, rel_tol=1e-10
            ), f"{actual_value} is not {expected_value} in {row}"


def assert_columns(actual: DataFrame, schema: str) -> None:
    """Assert that the column names, order and types exactly match the DDL schema."""
    assert actual.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


def assert_matches_sql(
    actual: DataFrame, package: str, statement_name: str, data_dir: str
) -> None:
    """Assert that the columns and rows match the result of running the package's named SQL statement in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_statements(package)[statement_name])
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
