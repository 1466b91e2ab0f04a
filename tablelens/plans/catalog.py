"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tablelens.plans import (
    bitmaps,
    blooms,
    csv_files,
    inclusions,
    messages,
    profiles,
    puzzles,
    streams,
)

MODULES = (inclusions, profiles, csv_files, puzzles, messages, bitmaps, blooms, streams)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
