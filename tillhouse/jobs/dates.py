"""Parse and validate the date arguments of jobs."""

from __future__ import annotations

import re
from datetime import date

from tillhouse.errors import InvalidRequestError
from tillhouse.sources.operation_log import utc_now


def parse_day(text: str | date) -> date:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format. A ``date`` is returned unchanged."""
    if isinstance(text, date):
        return text
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
            return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRequestError(f"{text!r} is not a day of the calendar") from error
    raise InvalidRequestError(f"{text!r} is not a date in the form YYYY-MM-DD")


def parse_requested_day(text: str | date, today: date | None = None) -> date:
    """Parse a date with :func:`parse_day` and reject it if it is in the future."""
    day = parse_day(text)
    if day > (today or utc_now().date()):
        raise InvalidRequestError(f"{day} lies in the future")
    return day
