from __future__ import annotations

import json

from tests.support.compare import assert_same_rows
from tests.support.tables import content, line
from tillhouse.cli import main


def test_load_report_and_export_end_to_end(spark, tmp_path, capsys):
    def run_cli(command: str) -> int:
        return main(command.format(tmp_path).split())

    (tmp_path / "roster.csv").write_text("kassa_code,folder_name\nK1,MAIN\n")
    (tmp_path / "landing/2025-02-14/1/K1/MAIN/1").mkdir(parents=True)
    (tmp_path / "landing/2025-02-14/1/K1/MAIN/1/response.txt").write_bytes(
        content(line(1), line(2, 21))
    )

    load_command = "load-day --warehouse {0}/warehouse --landing {0}/landing --roster {0}/roster.csv --run-id 1 --date "
    assert run_cli(load_command + "2025-02-14") == 0
    assert json.loads(capsys.readouterr().out)["transactions_loaded"] == 2
    assert run_cli(load_command + "2999-01-01") == 2
    assert "lies in the future" in capsys.readouterr().err

    assert (
        run_cli(
            "report check_missing_transactions --data {0}/warehouse --set ids=1,2,3 --save {0}/found"
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "found")).select(
        "transaction_id_unique", "result"
    )
    assert_same_rows(report_df, [(1, "elsewhere"), (2, "bill"), (3, "missing")])
    assert (
        run_cli(
            "report items_by_source --data {0}/warehouse --set selector=K1 --set day=2025-02-14"
        )
        == 0
    )
    assert "K1/MAIN" in capsys.readouterr().out
    assert run_cli("report items_since --data {0}/warehouse --set first_day=soon") == 2
    assert run_cli("report items_since --data {0}/warehouse --set colour=red") == 2

    date_range_args = "--first 2025-02-14 --last 2025-02-14"
    assert (
        run_cli(
            "export-range --data {0}/warehouse --type 5 --format csv --out {0}/range "
            + date_range_args
        )
        == 2
    )
    export_command = (
        "export --data {0}/warehouse --out {0}/out --date 2025-02-14 --selector "
    )
    assert (run_cli(export_command + "K1/MAIN"), run_cli(export_command + "K2")) == (
        0,
        1,
    )
    assert [path.name for path in tmp_path.glob("out/*/*.txt")] == [
        "kassa_K1_MAIN_2025-02-14.txt"
    ]
