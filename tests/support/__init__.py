"""Shared test utilities: a pure-Python reference model of the loader, input builders, and comparison helpers."""
