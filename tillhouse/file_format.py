"""Format constants and read options for till export files."""

from __future__ import annotations

from dataclasses import dataclass

#: The header consists of a processed flag, a database id and a report number.
HEADER_LINES = 3
#: First-line values that mark a file as already processed.
PROCESSED_FLAGS = ["1", "@"]
#: The flag and database id of files that this library writes; their third line is the record count.
EXPORT_HEADER = ["#", "1"]
#: A file is treated as unreadable if any line reaches this size.
MAX_LINE_BYTES = 4 * 1024 * 1024

#: A ``name.processed`` marker file next to ``name`` marks it as processed.
MARKER_SUFFIX = ".processed"
#: Acknowledgement files that tills write alongside their exports.
EXCLUDED_NAMES = ["SaveResult001.txt"]
#: Root directory for till uploads on the exchange server, and the prefix of every logical key.
RESPONSE_ROOT = "/response"

ENCODINGS = ("windows-1251", "utf-8")


@dataclass(frozen=True)
class FileFormat:
    """Options for reading till files.

    Attributes:
        encoding: Tills write Windows-1251; this library's exports are UTF-8.
        comma_is_always_decimal: ``0,485`` could be a weight or a number with a thousands separator, so by
            default it is treated as malformed. Set this for tills known never to write thousands separators.
    """

    encoding: str = "windows-1251"
    comma_is_always_decimal: bool = False

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {ENCODINGS}, not {self.encoding!r}"
            )


TILL_FORMAT = FileFormat()
ARCHIVE_FORMAT = FileFormat("utf-8")
