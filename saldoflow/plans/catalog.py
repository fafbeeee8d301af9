"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saldoflow.plans import audit, filing, intake, ledger, streams, validation

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (intake, validation, ledger, filing, audit, streams)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
