"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame

from straphanger import plans


@dataclass(frozen=True)
class Query:
    """A query function that takes ``(spark, data_dir)``, and its DuckDB SQL equivalent, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Discover the public functions in this package that take ``spark`` and ``data_dir`` first."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
