"""Look up predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from quintal import queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take a ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
