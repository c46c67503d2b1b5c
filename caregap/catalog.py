"""Discovery of the built-in queries exposed by the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from caregap import queries


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the :mod:`caregap.queries` modules, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        if not module.ispkg
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }
