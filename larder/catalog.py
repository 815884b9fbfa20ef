"""Discovery of the built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "staging",
    "warehouse",
    "graph",
    "recipes",
    "analytics",
    "quality",
    "changes",
    "streaming",
    "matching",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules; each takes a session and a folder."""
    modules = [
        importlib.import_module(f"larder.{package}.queries") for package in AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
