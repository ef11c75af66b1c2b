"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from ludolens.plans import (
    adhoc,
    batches,
    collection,
    dashboards,
    exchange,
    landing,
    maintenance,
    market,
    models,
    monitoring,
    normalization,
    quality,
    success,
)
from ludolens.streaming import catalogue, requests

_JOB_MODULES = (
    landing,
    collection,
    batches,
    exchange,
    normalization,
    maintenance,
    market,
    success,
    quality,
    dashboards,
    monitoring,
    models,
    catalogue,
    requests,
    adhoc,
)


def discover_jobs(
    modules: Iterable[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
