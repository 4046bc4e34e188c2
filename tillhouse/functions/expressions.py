"""Small general-purpose expression builders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    lit,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression at every reference in the filter. Catalyst cannot inline
    a generator's output, so wrapping an expensive expression in a generator prevents recomputation.
    """
    return explode(array(value))


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def without_codegen_sql(value: str) -> str:
    """Wrap ``value`` so that its enclosing projection is excluded from whole-stage code generation.

    Whole-stage codegen turns a projection of about forty parsed or formatted fields into one method that is too
    large to JIT-compile and runs at half speed. A higher-order function makes Spark generate many small methods.
    """
    return let_sql("value", value, "value")


def literal_sql(value: object) -> str:
    """Render a trusted internal constant (integer, simple string, or list or dict of these) as a SQL literal."""
    if isinstance(value, Mapping):
        return f"map({', '.join(f'{literal_sql(key)}, {literal_sql(item)}' for key, item in value.items())})"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal_sql, value))})"
    return repr(value)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """Return the first label in ``cases`` whose condition is true, or ``otherwise`` if none is."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in the order given."""
    return array_compact(
        array(*[when(condition, label) for label, condition in cases.items()])
    )


def null_if_empty(column: str) -> Column:
    """Replace empty strings in a column with null."""
    return when(col(column) != "", col(column))


def zero_if_null(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that fills nulls in numeric columns with zero."""
    return {column: coalesce(column, lit(0)) for column in columns}


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal, unaffected by the system or session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval containing a ``timestamp_ntz``, counted from the Unix epoch."""
    return floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
        / interval.total_seconds()
    )
