"""Discovery of the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeflux.plans import (
    estimates,
    history,
    ingest,
    inventory,
    landing,
    streams,
    transforms,
    trip_amounts,
    trips,
    writes,
)

_MODULES = (
    ingest,
    landing,
    inventory,
    transforms,
    writes,
    history,
    trips,
    streams,
    estimates,
    trip_amounts,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
