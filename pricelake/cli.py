"""Command-line interface. Commands exit with status 1 if the job or an error-level check fails."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.errors import PricelakeError, QualityError
from pricelake.locations import Locations
from pricelake.plans.catalog import publish_catalog_names
from pricelake.plans.refresh import refresh
from pricelake.plans.report import read_latest_report
from pricelake.plans.warehouse import Build, Warehouse, build_warehouse
from pricelake.quality.checks import check_freshness
from pricelake.schemas import ARRIVAL_SCHEMA
from pricelake.session import build_session
from pricelake.sources.bronze import bronze_table, scan_bronze
from pricelake.sources.ingest import ingest
from pricelake.sources.landing import land_sources
from pricelake.sources.lookups import load_manifest, load_states
from pricelake.streaming.files import refresh_on_arrival
from pricelake.streaming.runner import read_stream

log = logging.getLogger("pricelake")

QUERY_PACKAGES = (
    "sources",
    "marts",
    "quality",
    "plans",
    "incremental",
    "streaming",
    "analytics",
    "sketches",
    "networks",
    "models",
)

ARGUMENTS = {
    "--root": {
        "required": True,
        "type": Locations.under,
        "help": "the folder of the installation",
    },
    "--mode": {
        "required": True,
        "choices": ["real", "sample"],
        "help": "load downloads or offline samples",
    },
    "--manifest": {"help": "the list of sources, as YAML, CSV or Parquet"},
    "--states": {
        "help": "CSV or Parquet lookup: state, state_name, region (default: the states of Brazil)"
    },
    "--bronze": {
        "help": "read bronze from this table, path or glob instead of the installation's"
    },
    "--force": {
        "action": "store_true",
        "help": "do not skip files whose content is unchanged",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed date instead of reading it as null",
    },
    "--catalog": {
        "action": "store_true",
        "help": "also publish in Spark's catalog, as marts.<table>",
    },
    "--batch-bytes": {
        "type": int,
        "help": "commit after about this many bytes (default: after the whole backlog)",
    },
    "--time": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, in UTC (default: now)",
    },
    "--arrivals": {
        "required": True,
        "help": "Parquet folder: arrival_id, arrived_at, file_name, file_bytes",
    },
    "--data": {"required": True, "help": "the dataset folder"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "statement": {"help": "SQL over views such as marts_weekly_summary"},
    "name": {"help": "one of the names that the command 'list' shows"},
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except PricelakeError as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"pricelake.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _land(args: argparse.Namespace) -> None:
    """Fetch the manifest's sources into the download folder."""
    land_sources(_load_manifest(args), args.root.downloads, force=args.force)


def _ingest(args: argparse.Namespace) -> None:
    """Load new and changed files into bronze."""
    ingest(_spark(), args.root, args.mode, _get_run_time(args), args.force)


def _build(args: argparse.Namespace) -> None:
    """Rebuild the marts and publish them if the data quality checks pass."""
    bronze = args.bronze or args.root.bronze
    _finalize_build(
        build_warehouse(
            _spark(), bronze, args.root.warehouse, _states(args), args.strict
        ),
        args,
    )


def _refresh(args: argparse.Namespace) -> None:
    """Land, ingest and build in one run."""
    manifest = _load_manifest(args) if args.mode == "real" else None
    refresh_args = (args.root, args.mode, _get_run_time(args), _states(args), manifest)
    _finalize_build(
        refresh(_spark(), *refresh_args, force=args.force, strict=args.strict), args
    )


def _watch(args: argparse.Namespace) -> None:
    """Ingest files that arrived since the last run and refresh the marts."""
    arrivals = read_stream(_spark(), args.arrivals, ARRIVAL_SCHEMA, args.batch_bytes)
    _finalize_build(
        refresh_on_arrival(arrivals, args.root, _states(args), args.strict), args
    )


def _report(args: argparse.Namespace) -> None:
    """Show the status of each source, file and table in the last refresh, listing problems first."""
    is_problem = col("status").isin("error", "warn", "blocked")
    _write_or_show(
        read_latest_report(_spark(), args.root).orderBy(
            is_problem.desc(), "stage", "item"
        ),
        args,
    )


def _freshness(args: argparse.Namespace) -> None:
    """Check the freshness of the bronze data."""
    bronze = scan_bronze(_spark(), args.bronze or args.root.bronze)
    result = check_freshness(bronze, "ingested_at", [_get_run_time(args)]).first()
    message = f"Freshness: {result.status}; the newest load is from {result.newest_ingested_at}"
    if result.status == "error":
        raise QualityError(message)
    log.log(logging.WARNING if result.status == "warn" else logging.INFO, message)


def _compact(args: argparse.Namespace) -> None:
    """Compact bronze, dropping replaced and purged rows, and list the folders that can now be deleted."""
    bronze = bronze_table(_spark(), args.root.bronze)
    bronze.compact_if_fragmented(max_versions=1)
    for folder in bronze.superseded_folders():
        print(folder)


def _sql(args: argparse.Namespace) -> None:
    """Run SQL on the published warehouse."""
    Warehouse(_spark(), args.root.warehouse).open().register_views()
    _write_or_show(_spark().sql(args.statement), args)


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:30} {function.__doc__.splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset."""
    query = discover_queries().get(args.name)
    if query is None:
        raise PricelakeError(f"There is no query called {args.name}")
    _write_or_show(query(_spark(), args.data), args)


BUILD_OPTIONS = ("--states", "--strict", "--catalog")
COMMANDS = {
    "land": (_land, ["--root", "--manifest", "--force"]),
    "ingest": (_ingest, ["--root", "--mode", "--time", "--force"]),
    "build": (_build, ["--root", "--bronze", *BUILD_OPTIONS]),
    "refresh": (
        _refresh,
        ["--root", "--mode", "--manifest", "--time", "--force", *BUILD_OPTIONS],
    ),
    "watch": (_watch, ["--root", "--arrivals", "--batch-bytes", *BUILD_OPTIONS]),
    "report": (_report, ["--root", "--output"]),
    "freshness": (_freshness, ["--root", "--bronze", "--time"]),
    "compact": (_compact, ["--root"]),
    "sql": (_sql, ["statement", "--root", "--output"]),
    "list": (_list, []),
    "query": (_query, ["name", "--data", "--output"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_run_time(args: argparse.Namespace) -> datetime:
    return args.time or datetime.now(timezone.utc)


def _states(args: argparse.Namespace) -> DataFrame:
    return load_states(_spark(), args.states)


def _load_manifest(args: argparse.Namespace) -> DataFrame:
    if not args.manifest:
        raise PricelakeError("Fetching sources needs --manifest")
    return load_manifest(_spark(), args.manifest)


def _finalize_build(build: Build, args: argparse.Namespace) -> None:
    if args.catalog:
        publish_catalog_names(_spark(), Warehouse(_spark(), args.root.warehouse))
    build.raise_if_blocked()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
