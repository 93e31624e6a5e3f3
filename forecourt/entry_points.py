"""Discovery of the jobs and reports that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "jobs",
    "dashboard",
    "quality",
    "analysis",
    "geo",
    "models",
    "streaming",
)


def _takes_session_and_folder(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name
        for param in parameters
        if param.default is param.empty and param.kind is not param.VAR_KEYWORD
    ]
    return required == ["spark", "folder"]


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are `spark` and `folder`, keyed by name."""
    entry_points = {}
    for package in (import_module(f"forecourt.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and name[0] != "_"
                    and _takes_session_and_folder(function)
                ):
                    entry_points[name] = function
    return entry_points
