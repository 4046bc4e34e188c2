"""The fact store: access to the 50 logical fact tables, independent of their grouping into physical tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse import layouts
from tillhouse.functions.expressions import without_codegen_sql
from tillhouse.functions.fields import format_sql
from tillhouse.functions.records import case_by_type_sql, joined_line_sql
from tillhouse.layouts import COMMON_FIELDS, LAYOUTS, Field, Kind, Layout, get_layout

Transform = Callable[[DataFrame], DataFrame]

# Named as a reserved field, but it holds the expired bonus amount.
_EXPIRED_BONUS_FIELD = (layouts.BONUS, "reserved_20")
# A projection with more CASE expressions on record type than this is too large for codegen to compile as one method.
_MAX_FUSED_CASES = 24


@dataclass(frozen=True)
class PhysicalTable:
    """A physical table that holds the records of one or more layouts, with one column per field name."""

    name: str
    layouts: tuple[Layout, ...]
    keeps_reserved: bool = True

    def keeps(self, layout: Layout, field: Field) -> bool:
        """Return whether this table stores ``field`` for records of ``layout``."""
        return (
            self.keeps_reserved
            or not field.is_reserved
            or (layout, field.name) == _EXPIRED_BONUS_FIELD
        )

    def column(self, field: Field) -> str:
        """Return the name of the column that stores a field.

        When layouts use the same name for fields of different kinds, a table with ``keeps_reserved`` has one column per
        kind. Otherwise, the first layout determines the column type.
        """
        has_own_column = (
            self.keeps_reserved and field.kind is not self._first_kinds[field.name]
        )
        return (
            f"{field.name}_{field.kind.name.lower()}" if has_own_column else field.name
        )

    @cached_property
    def kinds(self) -> dict[str, Kind]:
        """The kind of each field column, keyed by column name."""
        kinds: dict[str, Kind] = {}
        for layout in self.layouts:
            for field in layout.fields:
                if self.keeps(layout, field):
                    kinds.setdefault(self.column(field), field.kind)
        return kinds

    @cached_property
    def _first_kinds(self) -> dict[str, Kind]:
        return {
            field.name: field.kind
            for layout in reversed(self.layouts)
            for field in layout.fields
        }

    @property
    def tables(self) -> list[str]:
        return [table for layout in self.layouts for table in layout.tables]

    @property
    def schema(self) -> str:
        first, *rest = [f"{name} {kind.sql_type}" for name, kind in self.kinds.items()]
        return ", ".join([first, "source_folder STRING", "table_name STRING", *rest])

    def record_line_sql(self) -> str:
        """Build SQL that serializes a row as a semicolon-delimited line of its layout's fields, with nulls as empty."""
        kinds = self.kinds

        def format_field_sql(layout: Layout, field: Field) -> str:
            column = self.column(field)
            return (
                f"coalesce({format_sql(column, kinds[column])}, '')"
                if self.keeps(layout, field)
                else "''"
            )

        return joined_line_sql(self.layouts, format_field_sql)


class PositionalTable(PhysicalTable):
    """A physical table with one column per field position and kind. A row populates at most one column per position.

    Layouts use different names for a position but mostly agree on its kind. All 50 fact tables therefore fit in 64
    columns instead of the 169 needed by name, and a single projection decodes or formats them all.
    """

    def column(self, field: Field) -> str:
        return (
            field.name
            if field in COMMON_FIELDS
            else f"field_{field.position}_{field.kind.name.lower()}"
        )

    @cached_property
    def types_with(self) -> dict[Field, list[int]]:
        """A mapping from each distinct field to the record types that contain it."""
        types_by_field = defaultdict(list)
        for layout in self.layouts:
            for field in layout.fields:
                types_by_field[field].extend(layout.types)
        return dict(types_by_field)

    def record_line_sql(self) -> str:
        exprs_by_position = defaultdict(dict)
        for field in self.types_with:
            exprs_by_position[field.position][field.kind] = format_sql(
                self.column(field), field.kind
            )
        coalesced_exprs = {
            position: f"coalesce({', '.join(by_kind.values())}, '')"
            for position, by_kind in exprs_by_position.items()
        }
        return joined_line_sql(
            self.layouts, lambda _, field: coalesced_exprs[field.position]
        )


TX_ITEM = PhysicalTable("tx_item", (layouts.ITEM,))
TX_DOCUMENT = PhysicalTable("tx_document", (layouts.DOCUMENT,))
TX_PAYMENT = PhysicalTable(
    "tx_payment", (layouts.FISCAL_PAYMENT, layouts.NON_FISCAL_PAYMENT)
)
TX_OTHER = PhysicalTable(
    "tx_other",
    tuple(
        layout
        for layout in LAYOUTS
        if layout not in TX_ITEM.layouts + TX_DOCUMENT.layouts + TX_PAYMENT.layouts
    ),
    keeps_reserved=False,
)
#: The four wide tables that the analyses read.
ANALYSIS_TABLES = (TX_ITEM, TX_DOCUMENT, TX_PAYMENT, TX_OTHER)
#: The same four tables with all fields, including reserved ones.
FULL_WIDTH_TABLES = (
    TX_ITEM,
    TX_DOCUMENT,
    TX_PAYMENT,
    replace(TX_OTHER, keeps_reserved=True),
)
#: All fact tables in a single physical table, as stored in the warehouse.
ALL_RECORDS = PositionalTable("facts", LAYOUTS)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


@dataclass(frozen=True)
class FactStore:
    """Read access to the fact tables. A physical table is read only when a result needs it.

    Attributes:
        stacks: The physical tables.
        read: A function that reads one physical table.
        extra_columns: Non-field columns shared by all physical tables, passed through to every result.
    """

    stacks: Sequence[PhysicalTable]
    read: Callable[[PhysicalTable], DataFrame]
    extra_columns: tuple[str, ...] = ()

    def narrowed(self, transform: Transform, adds: Sequence[str] = ()) -> FactStore:
        """Return a store with a filter or join applied to each physical table, before any line is formatted."""
        extra_columns = tuple(dict.fromkeys([*self.extra_columns, *adds]))
        return replace(
            self,
            read=lambda physical_table: transform(self.read(physical_table)),
            extra_columns=extra_columns,
        )

    def keys(self) -> DataFrame:
        """Return one row per stored record, with its table, its source and the fields common to all layouts."""
        return self._across_stacks(lambda physical_table: [])

    def lines(self) -> DataFrame:
        """Return the same rows as :meth:`keys`, plus the serialized record in ``record_line``."""
        return self._across_stacks(
            lambda physical_table: [
                f"{physical_table.record_line_sql()} AS record_line"
            ]
        )

    def by_name(self) -> FactStore:
        """Return a store of the same records with columns named by field rather than by position."""
        return (
            replace(self, stacks=FULL_WIDTH_TABLES, read=self.restacked)
            if ALL_RECORDS in self.stacks
            else self
        )

    def rows_of(self, physical_table: PhysicalTable) -> DataFrame:
        """Read one physical table in its own schema."""
        return self.read(physical_table)

    def table(self, name: str) -> DataFrame:
        """Read one fact table, with all fields of its layout."""
        layout = get_layout(name)
        return self.restacked(PhysicalTable(name, (layout,))).where(
            col("table_name") == name
        )

    def restacked(self, target: PhysicalTable) -> DataFrame:
        """Return the records of the target's layouts, projected to the target's schema."""
        source_tables = [
            physical_table
            for physical_table in self.stacks
            if set(physical_table.layouts) & set(target.layouts)
        ]
        return _union_all(self._reshaped(source, target) for source in source_tables)

    def _across_stacks(
        self, get_extra_exprs: Callable[[PhysicalTable], list[str]]
    ) -> DataFrame:
        common_cols = [
            "table_name",
            "source_folder",
            *(field.name for field in COMMON_FIELDS),
            *self.extra_columns,
        ]
        return _union_all(
            self.read(physical_table).selectExpr(
                *common_cols, *get_extra_exprs(physical_table)
            )
            for physical_table in self.stacks
        )

    def _reshaped(self, source: PhysicalTable, target: PhysicalTable) -> DataFrame:
        """Convert ``source`` to the target's schema in one scan and projection, however many layouts they share."""
        shared_layouts = [
            layout for layout in source.layouts if layout in target.layouts
        ]
        cases_by_column = defaultdict(lambda: defaultdict(list))
        for layout in shared_layouts:
            for field in layout.fields:
                if source.keeps(layout, field) and target.keeps(layout, field):
                    source_col = source.column(field)
                    target_col = target.column(field)
                    kind = target.kinds[target_col]
                    typed_expr = (
                        source_col
                        if source.kinds[source_col] is kind
                        else f"CAST({source_col} AS {kind.sql_type})"
                    )
                    cases_by_column[target_col][typed_expr].extend(layout.types)
        type_count = sum(len(layout.types) for layout in shared_layouts)
        exprs = {
            name: case_by_type_sql(cases, type_count)
            for name, cases in cases_by_column.items()
        }
        case_cols = [name for name, expr in exprs.items() if expr.startswith("CASE")]
        if len(case_cols) > _MAX_FUSED_CASES:
            exprs[case_cols[-1]] = without_codegen_sql(exprs[case_cols[-1]])
        first, *rest = [
            f"{exprs.get(name, f'CAST(NULL AS {kind.sql_type})')} AS {name}"
            for name, kind in target.kinds.items()
        ]
        df = self.read(source)
        if len(shared_layouts) < len(source.layouts):
            df = df.where(
                col("table_name").isin(
                    [table for layout in shared_layouts for table in layout.tables]
                )
            )
        return df.selectExpr(
            first, "source_folder", "table_name", *rest, *self.extra_columns
        )
