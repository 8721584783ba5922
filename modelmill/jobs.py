"""Job discovery for the command line and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from modelmill import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in `__all__` by modules under `plans` and `streaming`, by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
