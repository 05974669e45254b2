"""Look up jobs by name and load the reference SQL that defines their results."""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

# A job takes a SparkSession and the directory of its input tables. Jobs that persist tables also
# take an output directory, `out_dir`.
Job = Callable[..., DataFrame]

AREAS = (
    "ingest",
    "loads",
    "quality",
    "maintenance",
    "reports",
    "matching",
    "sketches",
    "models",
    "streaming",
)

_INCLUDE = re.compile(r"\$\{(\w+)/(\w+)\}")


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the jobs in `area`, keyed by name."""
    package = importlib.import_module(f"starload.{area}")
    return {name: getattr(package, name) for name in package.__all__}


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def sql_definition(job: Job) -> str | None:
    """Return DuckDB SQL that computes `job`'s result from its inputs, or None if not expressible.

    The query is read from `sql/<job>.sql` in the job's package, where `${area/name}` includes
    another such file. Tests compare each job's output against this query.
    """
    package = inspect.getmodule(job).__package__
    return _read_sql(package, job.__name__) if package else None


def _read_sql(package: str, name: str) -> str | None:
    path = resources.files(package) / "sql" / f"{name}.sql"
    if not path.is_file():
        return None
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: _read_sql(f"starload.{match[1]}", match[2]), sql)
