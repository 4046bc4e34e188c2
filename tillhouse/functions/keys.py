"""Key expressions that identify sources, files and file versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    instr,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from tillhouse.file_format import RESPONSE_ROOT


def kassa_code() -> Column:
    """Extract the shop code: the part of ``source_folder`` before the first slash, or all of it if there is none."""
    return substring_index("source_folder", "/", 1)


def folder_name() -> Column:
    """Extract the part of ``source_folder`` after the first slash, or null if there is none."""
    slash_pos = instr("source_folder", "/")
    return when(slash_pos > 0, substr("source_folder", slash_pos + 1))


def source_selectors() -> Column:
    """Return the selectors that match ``source_folder``: its full name and its shop code. Null if it has no slash.

    Listing them per row turns an exact-or-prefix match into an equi-join condition.
    """
    return when(
        col("source_folder").contains("/"), array("source_folder", kassa_code())
    )


def matches_selector(selector: str) -> Column:
    """Return whether ``source_folder`` matches ``selector``, as a predicate that can be pushed down to the scan."""
    source = col("source_folder")
    return source == selector if "/" in selector else source.startswith(f"{selector}/")


def response_folder() -> Column:
    """Return the upload directory for ``source_folder`` on the exchange server."""
    return concat(lit(f"{RESPONSE_ROOT}/"), "source_folder")


def remote_path() -> Column:
    """Return a delivered file's path on the exchange server."""
    return concat(response_folder(), lit("/"), "file_name")


def logical_key() -> Column:
    """Return the key shared by deliveries of one file. Tills reuse file names, so it includes the requested date."""
    return concat(remote_path(), lit("|"), col("requested_date").cast("string"))


def version_key() -> Column:
    """Return the key for one version of a logical file: a hash of ``logical_key`` and ``content_hash``."""
    return sha2(concat("logical_key", lit("|"), "content_hash"), 256)
