"""Job discovery and CLI: ``python -m postlake.jobs list`` describes jobs, and ``run`` runs one."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from postlake import jobs
from postlake.session import get_or_create_session


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir, ...)``, by name."""
    module_names = (module.name for module in pkgutil.iter_modules(jobs.__path__))
    modules = (
        importlib.import_module(f"{jobs.__name__}.{n}")
        for n in module_names
        if n != "__main__"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    jobs_by_name = all_jobs()
    parser = argparse.ArgumentParser(
        "postlake.jobs", description="List or run ready-made jobs."
    )
    actions = parser.add_subparsers(dest="action", required=True)
    actions.add_parser("list", help="say what each job does")
    run = actions.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=jobs_by_name, metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument("output", help="a new folder for the result, as Parquet")
    run.add_argument(
        "--warehouse", help="where the job keeps the tables that it stores"
    )
    options = parser.parse_args(argv)

    if options.action == "list":
        for name, job in jobs_by_name.items():
            summary = inspect.getdoc(job).split("\n\n")[0].replace("\n", " ")
            print(f"{name}: {summary}")
        return 0
    job = jobs_by_name[options.job]
    if options.warehouse and "warehouse" not in inspect.signature(job).parameters:
        parser.error(f"{options.job} takes no warehouse")
    job_kwargs = {"warehouse": options.warehouse} if options.warehouse else {}
    job(get_or_create_session(), options.data_dir, **job_kwargs).write.parquet(
        options.output
    )
    return 0
