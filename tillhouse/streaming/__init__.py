"""Structured Streaming jobs. Tills report late and send corrections for past days, so no job drops late data."""
