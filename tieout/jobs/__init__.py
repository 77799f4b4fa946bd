"""Built-in reconciliation jobs for a back-office database and its replica.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; ``backoffice`` describes the
tables in ``data_dir``. A job that writes results also takes ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.

For a module ``x``, ``x_sql`` defines its jobs' expected results in plain DuckDB SQL, without regard
for scalability. The tests validate the jobs against these reference queries.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))
