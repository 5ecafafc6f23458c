"""Job discovery and the registry of jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from brandledger import plans, streaming
from brandledger.settings import DEFAULTS

type Job = Callable[..., DataFrame]


def stores_output(job: Job) -> bool:
    """Return whether the job writes its own tables to an `output_dir`."""
    return "output_dir" in inspect.signature(job).parameters


def get_option_names(job: Job) -> list[str]:
    """Return the names of job-specific (keyword-only) options, as opposed to shared settings."""
    parameters = inspect.signature(job).parameters.values()
    return [p.name for p in parameters if p.kind is inspect.Parameter.KEYWORD_ONLY]


def _discover_jobs() -> Iterator[Job]:
    """Yield functions in the job packages whose `settings` parameter defaults to `DEFAULTS`."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for _, func in inspect.getmembers(module, inspect.isfunction):
                settings_param = inspect.signature(func).parameters.get("settings")
                if settings_param and settings_param.default is DEFAULTS:
                    yield func


JOBS: dict[str, Job] = {job.__name__: job for job in _discover_jobs()}
