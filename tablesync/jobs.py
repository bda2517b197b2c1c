"""Registry of all jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablesync.fleet import Options
from tablesync.plans import (
    checks,
    configs,
    copies,
    differences,
    estimates,
    metadata,
    open_data,
    overview,
    predictions,
    privileges,
    publication,
    tracking,
)
from tablesync.streaming import facts, rows

Job = Callable[[SparkSession, str, Options], DataFrame]

_MODULES = (
    publication,
    configs,
    checks,
    copies,
    privileges,
    tracking,
    metadata,
    open_data,
    overview,
    differences,
    estimates,
    predictions,
    facts,
    rows,
)


def _is_job(name: str, member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not name.startswith("_")
    return is_public_function and list(inspect.signature(member).parameters) == [
        "spark",
        "data_dir",
        "options",
    ]


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member)
}
