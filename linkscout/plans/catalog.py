"""Plan lookup by name and plan argument parsing."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkscout.plans import (
    audits,
    discovery,
    estimates,
    evidence,
    graph,
    learning,
    maintenance,
    ranking,
    relations,
    search,
    similarity,
    social,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    audits,
    discovery,
    estimates,
    evidence,
    graph,
    learning,
    maintenance,
    ranking,
    relations,
    search,
    similarity,
    social,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans by name. A plan is any public function defined in one of ``MODULES``."""
    return {
        name: plan
        for module in MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_arguments(plan: Plan, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into extra plan arguments, each cast to its default's type."""
    _, _, *parameters = inspect.signature(plan).parameters.values()
    defaults = {param.name: param.default for param in parameters}
    arguments = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{plan.__name__} takes {list(defaults)}, not {name!r}")
        match defaults[name]:
            case date() as default_date:
                arguments[name] = default_date.fromisoformat(raw_value)
            case tuple():
                arguments[name] = tuple(raw_value.split(","))
            case int():
                arguments[name] = int(raw_value)
            case _:
                arguments[name] = raw_value
    return arguments
