"""Job discovery for the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tasktally import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")
