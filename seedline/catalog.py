"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from seedline.plans import (
    favorites,
    forecasters,
    history,
    history_steps,
    ingestion,
    maintenance,
    matchup_steps,
    matchups,
    new_season,
    quality,
    seasons,
    seed_forecasts,
    tournaments,
    winning_seeds,
)
from seedline.streaming import aggregates, feeds, predictions

JOB_MODULES = (
    ingestion,
    quality,
    maintenance,
    seasons,
    tournaments,
    history,
    matchups,
    favorites,
    new_season,
    winning_seeds,
    seed_forecasts,
    forecasters,
    aggregates,
    feeds,
    predictions,
    matchup_steps,
    history_steps,
)


def _is_job_function(function: Callable) -> bool:
    """Return whether the function is public and its only required parameters are ``spark`` and ``data_dir``."""
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job_function(member)
    }


JOBS = discover_jobs(*JOB_MODULES)
