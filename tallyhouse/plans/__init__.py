"""Predefined jobs over the lakehouse datasets, with one package per subject area.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables also take an
`output_dir`; if it is omitted, they use a temporary directory that lasts until the application ends.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path


def find_jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job is a public function in these packages whose first parameter is `spark`."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            takes_session = list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]
            if (
                function.__module__ == module_info.name
                and takes_session
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def load_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query for a job's default output from `<job name>.sql` next to its module, if it exists."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
