"""Look up the predefined plans and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "facts",
    "terminals",
    "fraud",
    "audits",
    "streams",
    "lifecycle",
    "analytics",
)


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each area's ``queries`` module that accept ``data_dir``, keyed by name."""
    return {
        name: function
        for area in AREAS
        for name, function in vars(
            import_module(f"{__package__}.{area}.queries")
        ).items()
        if inspect.isfunction(function)
        and name[0] != "_"
        and "data_dir" in inspect.signature(function).parameters
    }


def load_sql_statements() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the plan packages, keyed by plan name."""
    sql_files = (
        file
        for area in AREAS
        for file in files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in sql_files
        )
    )
