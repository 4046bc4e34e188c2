"""Write a feed of mixed record types to typed fact tables.

Each layout has its own schema and therefore needs a separate write. To keep those writes cheap, the feed is first
staged once as text, in one directory per layout and range-partitioned by the tables' sort order. Each layout's write
then decodes only its own files, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.expressions import literal_sql
from tillhouse.functions.records import date_sql, leading_fields_sql
from tillhouse.layouts import ID, LAYOUT_BY_TABLE, LAYOUTS, Layout
from tillhouse.operators.decoding import decode
from tillhouse.sources.schemas import Table
from tillhouse.store import PhysicalTable

#: The file and line that last wrote a record; null for records imported from an initial state.
LINEAGE_COLUMNS = ("delivery_seq", "line_no")
#: The partition column of the staged feed.
LAYOUT_COLUMN = "layout"
#: The sort order within fact table files. It enables data skipping for filters on date or source.
TABLE_SORT_ORDER = ["table_name", "transaction_date", "source_folder", ID]

#: The physical table for each layout.
PHYSICAL_TABLE_BY_LAYOUT = {
    layout: PhysicalTable(f"facts/{layout.name}", (layout,)) for layout in LAYOUTS
}


def to_table_definition(physical_table: PhysicalTable) -> Table:
    """Build the table definition for a layout's records, with lineage columns and partitioned by ``table_name``."""
    schema = ", ".join(
        [physical_table.schema, *(f"{column} BIGINT" for column in LINEAGE_COLUMNS)]
    )
    return Table(physical_table.name, schema, partition_by=("table_name",))


def range_partition_records(records_df: DataFrame) -> DataFrame:
    """Add the ``layout`` column and range-partition by layout and table sort order, ready to be written by layout."""
    layout_map_sql = literal_sql(
        {table: layout.name for table, layout in LAYOUT_BY_TABLE.items()}
    )
    with_layout_df = records_df.selectExpr(
        "*", f"{leading_fields_sql('raw_line')} AS fields"
    ).selectExpr(
        *records_df.columns,
        f"{layout_map_sql}[table_name] AS {LAYOUT_COLUMN}",
        f"{date_sql('fields')} AS transaction_date",
    )
    return with_layout_df.repartitionByRange(LAYOUT_COLUMN, *TABLE_SORT_ORDER).drop(
        "transaction_date"
    )


def decode_layout_records(
    feed_df: DataFrame, layout: Layout, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Filter the staged feed to one layout and decode its records."""
    layout_df = feed_df.where(
        (col(LAYOUT_COLUMN) == layout.name) & col("raw_line").isNotNull()
    )
    return decode(
        layout_df,
        layout.fields,
        ["table_name", "source_folder", *LINEAGE_COLUMNS],
        file_format,
    )


def prepare_for_write(df: DataFrame, layout: Layout) -> DataFrame:
    """Select the typed columns in table order and sort each partition by the table's sort order."""
    first_column, *other_columns = [field.name for field in layout.fields]
    return df.selectExpr(
        first_column, "source_folder", "table_name", *other_columns, *LINEAGE_COLUMNS
    ).sortWithinPartitions(TABLE_SORT_ORDER)
