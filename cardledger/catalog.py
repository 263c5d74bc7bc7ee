"""Discover job entry points: public functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from cardledger import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs that run on a data directory, keyed by function name."""
    jobs = {}
    for package in (plans, streaming, models):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            jobs |= {name: job for name, job in functions if _is_entry_point(job)}
    return dict(sorted(jobs.items()))


def summary(job: Job) -> str:
    """Return the first line of a job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def parse_parameters(job: Job, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse a job's optional parameters, casting each string to the type of its default."""
    defaults = {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }
    if unknown := sorted(raw_params.keys() - defaults.keys()):
        supported = ", ".join(defaults) or "none"
        raise ValueError(
            f"{job.__name__} has no parameter {unknown[0]}; it takes {supported}"
        )
    return {
        name: _cast_to_default_type(defaults[name], value)
        for name, value in raw_params.items()
    }


def _is_entry_point(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and ".sources." not in function.__module__
    )


def _cast_to_default_type(default: Any, value: str) -> Any:
    if isinstance(default, date):
        return type(default).fromisoformat(value)
    return value if default is None else type(default)(value)
