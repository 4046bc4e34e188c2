"""Validation of stored records against configurable data quality rules.

A rule file is a JSON list. Each rule has a ``name``, a ``check``, the ``columns`` to validate, and optionally the record
``types`` it applies to (default: all), a ``where`` object of column equality filters, and bounds::

    {"name": "amount_range", "check": "between", "columns": ["position_total_amount"],
     "types": [1, 11], "where": {"operation_type": 0}, "minimum": 0, "maximum": 100000}

The supported checks are ``present``, ``not_future`` and ``between``. Nulls violate only ``present``.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tillhouse.functions.retail import has_type
from tillhouse.layouts import RECORD_KEY, TABLE_BY_TYPE, get_layout, get_table_name
from tillhouse.store import PhysicalTable, FactStore

SUPPORTED_CHECKS = ("present", "not_future", "between")


@dataclass(frozen=True)
class Rule:
    """A data quality rule. Construction fails if it references an unknown check, record type or column."""

    name: str
    check: str
    columns: Sequence[str]
    types: Sequence[int] = tuple(TABLE_BY_TYPE)
    where: Mapping[str, object] = field(default_factory=dict)
    minimum: Decimal | int | None = None
    maximum: Decimal | int | None = None

    def __post_init__(self) -> None:
        if self.check not in SUPPORTED_CHECKS:
            raise ValueError(
                f"rule {self.name!r}: the check must be one of {SUPPORTED_CHECKS}"
            )
        for record_type in self.types:
            for column in [*self.columns, *self.where]:
                get_layout(get_table_name(record_type)).field(column)

    def is_broken_by(self, value: Column, today: date) -> Column:
        if self.check == "present":
            return value.isNull()
        if self.check == "not_future":
            return value > today
        return (value < lit(self.minimum)) | (value > lit(self.maximum))


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from the JSON text of a rule file."""
    return [Rule(**entry) for entry in json.loads(text, parse_float=Decimal)]


def load_default_rules() -> list[Rule]:
    """Load the rules from the bundled ``quality_rules.json``."""
    return parse_rules(
        resources.files("tillhouse")
        .joinpath("quality_rules.json")
        .read_text(encoding="utf-8")
    )


def find_violations(store: FactStore, rules: Sequence[Rule], today: date) -> DataFrame:
    """Return one row per stored record, violated rule and column. All rules run in one pass, without a shuffle."""
    if not rules:
        raise ValueError("there are no rules to check")
    store = store.by_name()
    checks_by_table = {
        table: _build_checks(table, rules, today) for table in store.stacks
    }
    table_violations = [
        _apply_checks(store.rows_of(table), checks)
        for table, checks in checks_by_table.items()
        if checks
    ]
    return reduce(DataFrame.union, table_violations)


def _build_checks(
    table: PhysicalTable, rules: Sequence[Rule], today: date
) -> list[tuple[str, str, Column]]:
    """Return a (rule name, column, violation condition) tuple for each check that applies to a physical table."""

    def col_or_null(column: str) -> Column:
        return col(column) if column in table.kinds else lit(None)

    checks = []
    for rule in rules:
        if types := [
            code
            for layout in table.layouts
            for code in layout.types
            if code in rule.types
        ]:
            conditions = [
                col_or_null(column) == expected
                for column, expected in rule.where.items()
            ]
            is_applicable = reduce(operator.and_, conditions, has_type(*types))
            checks += [
                (
                    rule.name,
                    column,
                    is_applicable & rule.is_broken_by(col_or_null(column), today),
                )
                for column in rule.columns
            ]
    return checks


def _apply_checks(
    df: DataFrame, checks: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    violations = [
        when(
            is_violated,
            struct(lit(rule_name).alias("rule"), lit(column).alias("column_name")),
        )
        for rule_name, column, is_violated in checks
    ]
    has_violation = reduce(operator.or_, [is_violated for _, _, is_violated in checks])
    return df.where(has_violation).select(
        *RECORD_KEY, inline(array_compact(array(*violations)))
    )
