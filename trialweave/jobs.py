"""Job discovery and reference SQL loading."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from trialweave import plans, streaming

Job = Callable[..., DataFrame]

_PLANS_DIR = Path(plans.__file__).parent


@cache
def all_jobs() -> dict[str, Job]:
    """Return jobs by name: the functions in ``plans`` and ``streaming`` that take ``spark, data_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's result with default parameters, or None if there is none.

    The query is stored next to the job in ``<name>.sql`` and reads the data directory's tables by name. A
    ``-- uses: a, b`` line declares its dependencies: queries from other jobs or from ``plans/shared_sql``.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    dependencies = _resolve_shared_queries(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_shared_queries(query: str) -> dict[str, str]:
    """Return the transitive dependencies of ``query`` in topological order."""
    dependencies = {}
    for names in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in names.split(", "):
            sql = next(_PLANS_DIR.glob(f"*/{name}.sql")).read_text(encoding="utf-8")
            dependencies |= _resolve_shared_queries(sql) | {name: sql}
    return dependencies
