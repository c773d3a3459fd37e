"""CLI entry point: ``python -m postlake {build,embed,search,gold} --warehouse LOCATION ...``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from postlake.operators.labels import SheetLayout
from postlake.plans.commands import DEFAULT_MODEL, Settings, run_command
from postlake.plans.warehouse import Warehouse
from postlake.session import get_or_create_session
from postlake.sources.database import DatabaseTable
from postlake.sources.store import MissingTableError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as JSON Lines, and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    layout = _build_from_options(SheetLayout, options)
    aliases = dict(options.get("alias") or [])
    settings = _build_from_options(
        Settings, {**options, "layout": layout, "aliases": aliases}
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("postlake").setLevel(logging.INFO)
    try:
        result = run_command(get_or_create_session(), options["command"], settings)
    except (ValueError, FileNotFoundError, MissingTableError) as error:
        print(f"postlake {options['command']}: {error}", file=sys.stderr)
        return 1
    for record in (
        _show_or_store_results(result, settings)
        if isinstance(result, DataFrame)
        else [result]
    ):
        print(json.dumps(record, ensure_ascii=False))
    return 0


def _show_or_store_results(results: DataFrame, settings: Settings) -> list[dict]:
    """Return up to ``top_k`` rows for one query, or store batch results and return the count."""
    if settings.query is not None:
        return [row.asDict() for row in results.orderBy("rank").take(settings.top_k)]
    with Warehouse(results.sparkSession, settings.warehouse).store(
        "searches"
    ).draft() as draft:
        return [{"result_rows": draft.replace("results", results)}]


def _build_from_options(dataclass_type: type, options: dict):
    field_values = {
        field.name: options.get(field.name) for field in fields(dataclass_type)
    }
    return dataclass_type(
        **{name: value for name, value in field_values.items() if value is not None}
    )


def _parse_alias(text: str) -> tuple[str, str]:
    header, separator, column = text.rpartition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected HEADER=COLUMN, got {text!r}")
    return header, column


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postlake", description="Ingest, search and label posts."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser(
        "build", help="rebuild bronze, silver, the export and serving"
    )
    embed = commands.add_parser("embed", help="store a vector for every post")
    search = commands.add_parser("search", help="rank posts by keywords and meaning")
    gold = commands.add_parser("gold", help="append annotation sheets to the label log")

    for command in (build, embed, search, gold):
        command.add_argument(
            "--warehouse", required=True, help="folder that holds all layers"
        )
    for command in (build, embed, gold):
        command.add_argument(
            "--clock", type=datetime.fromisoformat, help="stamp; default now, UTC"
        )
    for command in (embed, search):
        command.add_argument(
            "--model",
            help=f"token table, ONNX folder or model name; default {DEFAULT_MODEL}",
        )

    sheets_help = "a CSV file, a workbook, a folder of them, or a Parquet table"
    build.add_argument("posts", help=f"{sheets_help} with the columns of raw_posts")
    build.add_argument(
        "--database", type=DatabaseTable, help="a JDBC URL to publish the posts to"
    )
    build.add_argument(
        "--alias",
        type=_parse_alias,
        action="append",
        help="a further header, as in body=selftext",
    )
    build.add_argument(
        "--allow-empty", action="store_true", help="build even if no post loads"
    )
    embed.add_argument(
        "--database", type=DatabaseTable, help="the JDBC URL of the published posts"
    )

    query_group = search.add_mutually_exclusive_group(required=True)
    query_group.add_argument("query", nargs="?", help="the words to search for")
    query_group.add_argument(
        "--queries", help="a Parquet table of query_id and query_text"
    )
    search.add_argument("--top-k", type=int, help="results per query; default 20")
    search.add_argument(
        "--bm25-weight", type=float, help="0 ranks by cosine, 1 by keywords alone"
    )

    gold.add_argument("labels", help=sheets_help)
    gold.add_argument("--id-column", help="default post_id")
    gold.add_argument(
        "--annotator-column", help="the column that names each row's annotator"
    )
    gold.add_argument(
        "--default-annotator", help="credited where a row names no annotator"
    )
    gold.add_argument("--ignored-columns", nargs="*", help="columns that are not tasks")
    gold.add_argument("--item-type", help="default post")
    gold.add_argument("--label-source", help="default human")
    gold.add_argument("--guideline-ver", help="default v1")
    return parser
