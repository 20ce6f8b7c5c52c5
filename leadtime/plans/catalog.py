"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadtime.plans.evaluation import experiments, forecasts
from leadtime.plans.exploration import delays, profiles
from leadtime.plans.links import ranking, structure
from leadtime.plans.modelling import (
    classifiers,
    encodings,
    end_to_end,
    gini,
    searches,
    splits,
)
from leadtime.plans.preparation import airports, features, flights, weather

# Every public function defined in these modules is registered as a job.
_MODULES = (
    airports,
    flights,
    weather,
    features,
    profiles,
    delays,
    splits,
    encodings,
    gini,
    classifiers,
    searches,
    end_to_end,
    forecasts,
    experiments,
    structure,
    ranking,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
