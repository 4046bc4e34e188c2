"""Test that generated per-record methods stay within 8,000 bytes, above which the JVM skips JIT compilation."""

from __future__ import annotations

from tests.support.tables import line, make_record, write_tables
from tillhouse.operators.decoding import decode_records
from tillhouse.sources.tables import TableFolder
from tillhouse.store import ALL_RECORDS


def test_decode_and_restack_codegen_stays_within_jit_limit(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.enabled": "false"})
    key_exprs = ["string(id) AS source_folder", "string(id) AS table_name"]
    decoded_df = decode_records(
        spark.range(1).selectExpr(*key_exprs, f"concat(id, '{line('')}') AS raw_line"),
        keep=[],
    )
    restacked_df = TableFolder(
        spark, write_tables(tmp_path, records=[make_record(50, 1)])
    ).store.restacked(ALL_RECORDS)
    for df in (decoded_df, restacked_df):
        stages = df._jdf.queryExecution().debug().codegenToSeq()
        assert (
            max(
                stages.apply(index)._3().maxMethodCodeSize()
                for index in range(stages.size())
            )
            <= 8000
        )
