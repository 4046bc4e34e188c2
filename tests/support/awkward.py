"""Generators for small, synthetic edge-case tables, including malformed values.

Values are drawn from small sets, so ties, duplicates, nulls and key collisions are far more common than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.model import ParsedFile, show
from tests.support.tables import content, make_delivery
from tillhouse.layouts import ID, TABLE_BY_TYPE, Field, Kind, get_layout, get_table_name

SOURCES = ["K1/MAIN"] * 4 + [
    "K1/BAR 2",
    "K10/MAIN",
    "K1_MAIN/A",
    "k1/main",
    "К7/Зал+50%",
    "K2/A/B",
    "local",
]
DAYS = [date(2025, 2, 14)] * 3 + [
    date(2025, 2, 23),
    date(2025, 2, 24),
    date(2024, 2, 29),
    date(2031, 1, 1),
    None,
]
TIMES = [
    "00:00:00",
    "09:50:00",
    "09:59:59",
    "10:00:00",
    "10:00:00",
    "10:30:00",
    "11:00:01",
    "23:59:59",
    None,
]
TEXTS = [
    None,
    None,
    "a",
    "A",
    " a",
    "  ",
    "007",
    "Чай",
    "чай ",
    'say "hi", \\ twice',
    '""',
    "tab\there",
    "one\rtwo",
]
CODES = [None, 1, 2, 3]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["1", "1", "-1", "2", "3", "12.5", "-12.5", "0.000001", "100000", "100000.01"],
    ),
]
CARD_LISTS = [
    None,
    "1",
    "1|2",
    " 2 |3|3",
    "|",
    "@79|4",
    "#5",
    "$6| ",
    "7|8|9",
    "9|10",
    "Я|я",
    "11",
]
COMMON_TYPES = [
    1,
    11,
    11,
    11,
    2,
    12,
    42,
    42,
    55,
    55,
    55,
    45,
    49,
    40,
    40,
    36,
    21,
    27,
    57,
    60,
    9,
    32,
    61,
    63,
    26,
    29,
]

FIELD_TEXTS = {
    Kind.INTEGER: [
        "0",
        "-0",
        "1",
        "+7",
        "007",
        "-3",
        " 1",
        "1 ",
        "1.0",
        "x",
        str(2**63 - 1),
        str(2**63),
    ],
    Kind.DECIMAL: [
        *"0 0,00 -0.0 1 12,50 -2,5 .5 +5. 5, ,5 0,485 0.485 ,485 1,2345 2,150.75 1.234,56 1,000. 1.2.3 1.2.3,4".split(),
        *"1,2,3 1,5.x 1.5e2 1,5E-2 1e5,3 1e-7 5e-7 0.0000005 -0.0000005 0e50 1e-999999999 NaN Inf 0x10 1d".split(),
        *"1_0 - . e5 999999999999.999999 000000000000000012 0.1234567890123456789012345678901234567890123".split(),
        " 1",
        "1 ",
    ],
    Kind.DATE: [
        *"29.02.2024 29.02.2025 31.04.2025 01.01.0001 1.02.2025".split(),
        "14.02.2025 10:00:00",
        "2025-02-14",
    ],
    Kind.TEXT: [text for text in TEXTS if text] + ["0", "\xa0"],
}
PARSE_ERROR_LINES = [
    "1;14.02.2025;9:00:00",
    "torn",
    "1;14.02.2025;9:00:00;;1;1",
    "1;14.02.2025;9:00:00;ABC",
    "1;14.02.2025;9:00:00; 11",
    "1;14.02.2025;9:00:00;0;1;1",
    "x;14.02.2025;9:00:00;5;1;1",
    "1 ;14.02.2025;9:00:00;11;1;1",
    "9223372036854775808;14.02.2025;9:00:00;11;1;1",
    "0;30.02.2025;9:00:00;11;1;1",
    "1;29.02.2025;9:00:00;11;1;1",
    "1;14.02.2025;24:00:00;11;1;1",
    "1;14.02.2025;9:0:00;11;1;1",
    "1;14.02.2025;9:00:00;11;один;1",
    "1;14.02.2025;9:00:00;11;1;1x",
    "1;14.02.2025;9:00:00;11;1;1\r;7",
]
LOAD_ERROR_LINES = [
    ";14.02.2025;9:00:00;11;1;1",
    "000;14.02.2025;9:00:00;11",
    "1;14.02.2025;9:00:00;11;1;1;;;;1;1000000000000;-1e12",
    "1;14.02.2025;9:00:00;55;1;1;;;;;;999999999999.9999995",
    "1;14.02.2025;9:00:00;88;1;1" + ";" * 27 + "1E999999999",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by ``write_tables`` argument name."""
    rng = random.Random(seed)
    runs = [
        {
            "run_id": run_id,
            "requested_date": rng.choice(DAYS[2:4]),
            "started_at": datetime(2025, 3, 1, run_id),
        }
        for run_id in range(1, 19)
    ]
    files = _generate_deliveries(rng, runs[:-1])
    return {
        "records": _generate_stored_records(rng),
        "export_files": files,
        "load_runs": runs,
        "source_roster": [
            {"kassa_code": kassa, "folder_name": "MAIN"}
            for kassa in ("K1", "K1", "K10", "K404")
        ],
        **_generate_load_history(rng, [ParsedFile(row) for row in files]),
        "operation_events": _generate_operation_events(rng),
        "export_requests": _generate_export_requests(rng),
        "audit_probes": [_generate_probe(rng, seq) for seq in range(150)],
    }


def _random_id(rng: random.Random) -> int:
    return rng.choice(
        [
            rng.randint(1, 70),
            rng.randint(1, 200),
            rng.randint(-70, -1),
            5 * 10**9 + rng.randint(0, 3),
        ]
    )


def _random_record_type(rng: random.Random) -> int:
    return rng.choice(rng.choice([COMMON_TYPES, COMMON_TYPES, list(TABLE_BY_TYPE)]))


def _random_field_value(rng: random.Random, field: Field):
    values_by_name = {
        "cash_register_code": [1, 1, 1, 2, None],
        "document_number": [*range(1, 25), None],
        "base_document_number": [*range(1, 28), *[None] * 8],
        "operation_type": [0, 0, 0, 1],
        "customer_card_numbers": CARD_LISTS,
        "external_comment": [*TEXTS, "long " * 5000],
        "promotion_code": [None, 1, 2],
        "event_code": [None, 1],
        "payment_type_operation": [*map(Decimal, "0001356789"), Decimal("0.5")],
    }
    values_by_kind = {
        Kind.TEXT: TEXTS,
        Kind.INTEGER: CODES,
        Kind.DECIMAL: AMOUNTS,
        Kind.DATE: DAYS,
        Kind.TIME: TIMES,
    }
    value = rng.choice(values_by_name.get(field.name, values_by_kind[field.kind]))
    non_nullable = field.name in ("operation_type", "payment_type_operation")
    return value or (
        0 if field.keeps_zero and (non_nullable or rng.random() < 0.9) else None
    )


def _generate_stored_records(rng: random.Random) -> list[dict]:
    records = {}
    for _ in range(4000):
        row = _generate_stored_record(rng, _random_record_type(rng))
        for source in rng.sample(SOURCES, rng.choice([1] * 20 + [2, 4])):
            records[row["table_name"], source, row[ID]] = {
                **row,
                "source_folder": source,
            }
    return [*records.values(), *_generate_complete_receipts(rng)]


def _generate_stored_record(rng: random.Random, type_code: int) -> dict:
    row = {
        field.name: _random_field_value(rng, field)
        for field in get_layout(get_table_name(type_code)).fields
    }
    return row | {
        ID: _random_id(rng),
        "transaction_type": type_code,
        "table_name": get_table_name(type_code),
    }


def _generate_complete_receipts(rng: random.Random) -> list[dict]:
    """Generate complete receipts, since independently generated records rarely form one."""
    rows = []
    for document_number in range(100, 180):
        document_key = {
            "source_folder": rng.choice(SOURCES),
            "cash_register_code": 1,
            "document_number": document_number,
        }
        for type_code in [
            42,
            *rng.choices([1, 11, 11, 12], k=rng.randint(1, 12)),
            40,
            rng.choice([36, 45]),
            49,
            55,
        ]:
            rows.append(
                _generate_stored_record(rng, type_code)
                | document_key
                | {ID: 1000 + len(rows), "operation_type": 0}
            )
    return rows


def _generate_valid_line(rng: random.Random) -> str:
    type_code = _random_record_type(rng)
    fields = get_layout(get_table_name(type_code)).fields
    raw_values = [show(_random_field_value(rng, field)) for field in fields] + [
        "surplus",
        "1e99",
    ]
    for field in fields[6:]:
        if rng.random() < 0.3:
            raw_values[field.position - 1] = rng.choice(FIELD_TEXTS[field.kind])
    raw_values[0] = rng.choice(["{}", "{}", "{}", "+{}", "00{}"]).format(
        rng.randint(1, 12)
    )
    raw_values[2] = raw_values[2].removeprefix(rng.choice(["0", ""]))
    raw_values[3] = rng.choice(["{}", "{}", "{}", "0{}", "+{}"]).format(type_code)
    return ";".join(raw_values[: rng.choice([4, 6, 14, 30, 50, 50, 50])])


def _version(rng: random.Random) -> bytes:
    lines = [
        rng.choice(["{}", "{}", " \t{}\f", "\n{}"]).format(_generate_valid_line(rng))
        for _ in range(rng.randint(1, 14))
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    valid_content = content(*lines, ending=line_ending)
    invalid_lines = [
        rng.choice(PARSE_ERROR_LINES + LOAD_ERROR_LINES * 2)
        for _ in range(rng.choice([1, 1, 4]))
    ]
    edge_cases = [
        content(*lines[:2], *invalid_lines, *lines[2:], flag=rng.choice("###1")),
        content(*invalid_lines),
        content(*lines, flag=rng.choice(["1", " @ "])),
        content(ending=line_ending),
        content("", " "),
        rng.choice([b"", b"#\n7\n", b"#\n7\n\n", b"\xef\xbb\xbf1\n\x98\n\xc0"]),
    ]
    return rng.choice([*edge_cases, *[valid_content] * 6, valid_content.rstrip()])


def _generate_deliveries(rng: random.Random, runs: list[dict]) -> list[dict]:
    file_names = ["response.txt"] * 6 + ["_copy 1.txt"] * 3
    file_names += [
        "response.txt.processed",
        "old.processed",
        ".tmp",
        "SaveResult001.txt",
        "saveresult001.txt",
    ]
    versions, rows = {}, []
    for run in runs:
        run_files = sorted(
            {(rng.choice(SOURCES), rng.choice(file_names)) for _ in range(35)}
        )
        rng.shuffle(run_files)
        for source, name in run_files:
            key = source, name, run["requested_date"]
            versions[key] = versions.get(key) or [_version(rng) for _ in range(4)]
            metadata = {
                "run_id": run["run_id"],
                "source_folder": source,
                "file_name": name,
                "requested_date": key[2],
            }
            version = rng.choice(versions[key])
            rows.append(
                make_delivery(
                    10 * len(rows) + 5,
                    version,
                    received_at=run["started_at"],
                    **metadata,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_load_history(
    rng: random.Random, files: list[ParsedFile]
) -> dict[str, list[dict]]:
    def build_file_metadata(file: ParsedFile) -> dict:
        columns = {
            name: getattr(file, name)
            for name in ("logical_key", "remote_path", "source_folder")
        }
        return {
            **columns,
            "content_hash": file.hash,
            "updated_at": datetime(2025, 2, rng.randint(20, 23)),
        }

    ledger, events = {}, []
    for file in rng.sample(files, 40):
        ids_by_table = {
            get_table_name(_random_record_type(rng)): [
                rng.randint(1, 40) for _ in range(rng.randint(0, 30))
            ]
            for _ in range(8)
        }
        manifest = rng.choice(
            [None, "{}", '{"tx_cash_in_50": []}', *[json.dumps(ids_by_table)] * 4]
        )
        requested_date = rng.choice([None, file.requested_date])
        ledger[file.logical_key] = {
            **build_file_metadata(file),
            "requested_date": requested_date,
            "transaction_manifest": manifest,
        }
    for seq, file in enumerate(rng.choices(rng.sample(files, 40), k=70)):
        stage = rng.choice(["pending_finalize", "completed", "parse_failed"])
        state = {"stage": stage, "last_error": rng.choice(TEXTS)}
        identifiers = {"version_key": file.version_key, "filename": file.file_name}
        events += [
            {
                "event_seq": seq,
                "transaction_count": seq,
                **build_file_metadata(file),
                **identifiers,
                **state,
            }
        ] * rng.randint(1, 2)
    return {"load_ledger": list(ledger.values()), "lifecycle_events": events}


def _generate_operation_events(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2025, 3, 10, 10) + timedelta(seconds=offset)
        for offset in (-90000, -0.000001, 0, 0, 1.5)
    ]
    statuses = [
        "started",
        "queued",
        "processing",
        "timeout_reported",
        "completed",
        "partial",
        "failed",
        "abandoned",
    ]
    choices = {
        "operation_id": [f"op-{number}" for number in range(120)] + ["OP-1", "op-1 "],
        "request_id": [None, "", *map(str, range(14))],
        "operation_type": [
            None,
            "",
            "load",
            "load",
            "load",
            "download",
            "cli_load",
            "cli_local_load",
        ],
        "status": statuses,
        **dict.fromkeys(
            ["requested_date", "source_folder", "component", "instance_id"],
            [None, "", " ", "x"],
        ),
        **dict.fromkeys(
            ["error_message", "failed_stage"], [None, None, "", "", "Late", "late "]
        ),
        "started_at": [None, *timestamps],
        "updated_at": timestamps,
        "finished_at": [None] * 6 + timestamps,
        "timeout_report_sent": [False, False, False, True],
        "crash_suspected": [False, True],
    }
    events = [
        {"event_seq": seq} | {name: rng.choice(choices[name]) for name in choices}
        for seq in range(350)
    ]
    return rng.sample(events + events[::5], len(events) + len(events[::5]))


def _generate_export_requests(rng: random.Random) -> list[dict]:
    selectors = [
        *SOURCES,
        "K1",
        "K1",
        "K1_MAIN",
        "K2",
        "K2/A",
        "К7",
        "K%",
        "K_",
        "K1/",
        " K1",
        "",
        None,
    ]
    date_strings = [
        *map(str, DAYS),
        "2025-2-14",
        "2025-02-14 ",
        "14.02.2025",
        "2025-02-30",
        "",
        None,
    ]
    return [
        {
            "request_seq": seq,
            "source_selector": rng.choice(selectors),
            "requested_date": rng.choice(date_strings),
            "requested_at": rng.choice(
                [datetime(2025, 2, 23, 23, 59), datetime(2025, 2, 24)]
            ),
        }
        for seq in range(400)
    ]


def _generate_probe(rng: random.Random, seq: int) -> dict:
    transaction_id = rng.choice([None, _random_id(rng), 999])
    return {
        "probe_seq": seq,
        ID: transaction_id,
        "new_document_info": rng.choice([*TEXTS, "", "a;b"]),
    }
