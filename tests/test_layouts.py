from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from tests.support.tables import SCHEMAS, get_sample_path
from tillhouse import layouts


def test_56_record_types_map_to_50_tables():
    assert (
        len(layouts.LAYOUT_BY_TABLE)
        == sum(len(layout.tables) for layout in layouts.LAYOUTS)
        == 50
    )
    assert (
        len(layouts.TABLE_BY_TYPE)
        == sum(len(layout.types) for layout in layouts.LAYOUTS)
        == 56
    )
    assert (
        layouts.get_table_name(1)
        == layouts.get_table_name(11)
        == "tx_item_registration_1_11"
    )


@pytest.mark.parametrize("layout", layouts.LAYOUTS, ids=lambda layout: layout.name)
def test_layout_starts_with_common_fields_and_has_unique_names(layout):
    assert layout.fields[:7] == layouts.COMMON_FIELDS
    assert [field.position for field in layout.fields] == list(
        range(1, len(layout.fields) + 1)
    )
    assert len({field.name for field in layout.fields}) == len(layout.fields) >= 36


@pytest.mark.parametrize("code", [-1, 0, 5, 7, 8, 9999])
def test_rejects_unknown_record_types(code):
    with pytest.raises(ValueError, match="unknown record type"):
        layouts.get_table_name(code)


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_sample_tables(spark, name):
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    assert (
        dict(spark.read.parquet(f"{get_sample_path('sf0.001')}/{name}.parquet").dtypes)
        == declared_types
    )
