"""Registry of the reports available from the command line, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    audits,
    balances,
    deliveries,
    exports,
    loads,
    loyalty,
    models,
    runs,
    sales,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        deliveries,
        loads,
        runs,
        exports,
        audits,
        sales,
        loyalty,
        balances,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
