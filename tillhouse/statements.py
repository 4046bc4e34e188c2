"""DuckDB SQL statements that reproduce the output of each report or fully processed stream."""

from __future__ import annotations

from importlib import resources


def load_sql_statements(package: str) -> dict[str, str]:
    """Load the statements in a package's ``sql`` folder, keyed by file name without the extension."""
    files = sorted(
        resources.files(package).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
