"""Discovery of the jobs and reports that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "quality", "reports", "streaming", "learning")
_COMMON_PARAMETERS = ["spark", "source_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return the functions whose first parameters are ``spark, source_dir``, keyed by name."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == _COMMON_PARAMETERS
    }


def get_job_specific_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the parameters of ``job``, excluding the common ones and ``**kwargs``."""
    parameters = list(inspect.signature(job).parameters.values())[
        len(_COMMON_PARAMETERS) :
    ]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.VAR_KEYWORD
    ]


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"orgpulse.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
