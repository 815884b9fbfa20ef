"""The command line: run a job under a root folder, or a ready-made query on input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from larder.catalog import all_queries
from larder.graph.export import export_graph, build_export_report
from larder.plans.all_stages import Zones, run_all
from larder.plans.answers import QUERY_NAMES, answer
from larder.plans.graph_load import cache_statistics, load_graph, read_stored_graph
from larder.plans.ingestion import ingest_raw_tables, land_downloads
from larder.plans.production import produce, warehouse
from larder.plans.staging import stage
from larder.session import build_session
from larder.sources.datasets import Dataset
from larder.sources.jdbc import Database
from larder.sources.retention import find_obsolete_folders
from larder.warehouse.export import export_star
from larder.warehouse.marts import define_views

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command; the arguments default to those of the process."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if (
        options.command is _query
        and options.output_dir
        and not _accepts_output_dir(options.name)
    ):
        parser.error(f"{options.name} stores no tables, so it takes no --output-dir")
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    if "at" in options:
        log.info("To resume this run, pass --at %s", options.at.isoformat())
    spark = SparkSession.getActiveSession() or build_session(options.master)
    result = options.command(spark, options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.rows, truncate=60)


def _land(spark: SparkSession, options: Options) -> DataFrame:
    """Land a folder of raw tables."""
    return ingest_raw_tables(spark, options.raw, Zones.under(options.root).landing)


def _land_downloads(spark: SparkSession, options: Options) -> DataFrame:
    """Land downloaded laboratory JSON files and a Parquet product export."""
    paths = (options.json, options.parquet, Zones.under(options.root).landing)
    return land_downloads(
        spark, *paths, **_select_options(options, "json_lines", "skip_broken")
    )


def _stage(spark: SparkSession, options: Options) -> DataFrame:
    """Clean and merge the landed sources."""
    zones = Zones.under(options.root)
    choices = _select_options(options, "max_products", "corrected", "force")
    return stage(spark, zones.landing, zones.staging, **choices)


def _produce(spark: SparkSession, options: Options) -> DataFrame:
    """Load the star schema, define the marts and take the snapshots."""
    zones = Zones.under(options.root)
    choices = _select_options(options, "database", "force")
    return produce(spark, zones.staging, zones.production, options.at, **choices)


def _load_graph(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild and validate the food graph, and refresh the category statistics."""
    zones = Zones.under(options.root)
    choices = _select_options(options, "sample", "force")
    return load_graph(spark, zones.staging, zones.graph, options.at, **choices)


def _refresh_statistics(spark: SparkSession, options: Options) -> DataFrame:
    """Renew only the category statistics, which expire after an hour."""
    zones = Zones.under(options.root)
    return cache_statistics(
        spark, zones.staging, zones.graph, options.at, force=options.force
    )


def _run_all(spark: SparkSession, options: Options) -> DataFrame:
    """Run all four jobs on a folder of raw tables."""
    choices = _select_options(options, "corrected", "force")
    return run_all(spark, options.raw, options.root, options.at, **choices)


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the stored star schema to a relational database, and define the marts there."""
    star = warehouse(spark, Zones.under(options.root).production).current()
    return export_star(star, Database.from_settings(spark))


def _export_graph(spark: SparkSession, options: Options) -> DataFrame:
    """Write the stored graph as CSV files for the bulk import of a graph database."""
    graph = read_stored_graph(spark, Zones.under(options.root).graph)
    export = export_graph(graph, Dataset(spark, options.folder))
    log.info("The files are in %s", export.path)
    return build_export_report(export)


def _ask(spark: SparkSession, options: Options) -> DataFrame:
    """Answer a mart, warehouse or graph question from the stored tables."""
    return answer(spark, options.root, options.question)[options.question]


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL on the stored star schema and its marts."""
    define_views(warehouse(spark, Zones.under(options.root).production).current())
    return spark.sql(options.statement)


def _graph_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL on the stored node and edge tables."""
    for name, table in read_stored_graph(
        spark, Zones.under(options.root).graph
    ).tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(options.statement)


def _obsolete(spark: SparkSession, options: Options) -> None:
    """Print the folders that later runs or compactions have replaced. Nothing is deleted."""
    for path in find_obsolete_folders(spark, options.root):
        print(path)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query on a folder of raw tables or on a landing zone."""
    outputs = {"output_dir": options.output_dir} if options.output_dir else {}
    return all_queries()[options.name](spark, options.raw, **outputs)


def _select_options(options: Options, *names: str) -> dict[str, object]:
    return {name: getattr(options, name) for name in names}


def _accepts_output_dir(query: str) -> bool:
    return "output_dir" in inspect.signature(all_queries()[query]).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    arguments = {
        "raw": {"help": "folder with one <table>.parquet per input table"},
        "root": {
            "help": "folder that holds the landing, staging, production and graph zones"
        },
        "json": {"help": "file, folder or pattern of laboratory JSON documents"},
        "parquet": {"help": "file, folder or pattern of the product export"},
        "statement": {"help": "a Spark SQL query"},
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "see the list command",
        },
        "question": {
            "choices": QUERY_NAMES,
            "metavar": "question",
            "help": "%(choices)s",
        },
        "folder": {"help": "folder for the exported files"},
        "--at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc).replace(microsecond=0),
            "help": "run time in UTC (default: now); give the same one to resume a run",
        },
        "--json-lines": {
            "action": "store_true",
            "help": "the JSON has one record per line",
        },
        "--skip-broken": {
            "action": "store_true",
            "help": "quarantine malformed JSON files",
        },
        "--force": {
            "action": "store_true",
            "help": "also redo tasks whose output is up to date",
        },
        "--corrected": {"action": "store_true", "help": "true units, and no zero fill"},
        "--max-products": {
            "type": int,
            "default": 0,
            "help": "merge only the first products",
        },
        "--database": {"help": "catalog database in which to keep the views"},
        "--sample": {"type": int, "nargs": 2, "metavar": ("PER_SOURCE", "TOTAL")},
        "--output-dir": {"help": "folder for the tables of a query that stores some"},
        "--master": {"help": "Spark master URL, unless spark-submit sets it"},
        "--rows": {"type": int, "default": 50, "help": "rows of the result to print"},
        "--save": {"help": "write the whole result to this new Parquet folder instead"},
    }

    def add(command: Command, *names: str) -> None:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in (*names, "--master", "--rows", "--save"):
            subparser.add_argument(argument, **arguments[argument])

    add(_run_all, "raw", "root", "--at", "--corrected", "--force")
    add(_land, "raw", "root")
    add(_land_downloads, "json", "parquet", "root", "--json-lines", "--skip-broken")
    add(_stage, "root", "--corrected", "--max-products", "--force")
    add(_produce, "root", "--at", "--database", "--force")
    add(_load_graph, "root", "--at", "--sample", "--force")
    add(_refresh_statistics, "root", "--at", "--force")
    add(_export, "root")
    add(_export_graph, "root", "folder")
    add(_ask, "root", "question")
    add(_sql, "root", "statement")
    add(_graph_sql, "root", "statement")
    add(_obsolete, "root")
    add(_query, "name", "raw", "--output-dir")
    return parser
