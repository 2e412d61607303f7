"""The command line: `python -m gridcarbon <command>`. A job that fails exits with status 1."""

import inspect
import logging
import os
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gridcarbon import queries
from gridcarbon.functions.columns import cast_decimals_to_double
from gridcarbon.functions.time import utc_now
from gridcarbon.operators.pulls import WINDOW_DAYS
from gridcarbon.plans.audit import audit_idempotency
from gridcarbon.plans.build import BuildReport, build_models
from gridcarbon.plans.cleaning import publish_cleaned
from gridcarbon.plans.factor_release import release_factor_file
from gridcarbon.plans.gate import Gate
from gridcarbon.plans.ingest import ingest_pulls, sync_pages
from gridcarbon.plans.recovery import replay_archive, restore_export
from gridcarbon.plans.refresh import pull_window, refresh
from gridcarbon.plans.warehouse import DEFAULT_BUCKETS, Warehouse
from gridcarbon.schemas import API_PAGE, FEED_RECORD, READING
from gridcarbon.session import build_session
from gridcarbon.sources.api import DownloadConfig, HttpPageFetcher
from gridcarbon.sources.archive import PullArchive
from gridcarbon.sources.database import URL_SETTING, Database
from gridcarbon.sources.factors import get_builtin_factors, read_factor_csv
from gridcarbon.sources.folder import Folder
from gridcarbon.sources.parquet import ParquetTable
from gridcarbon.streaming.loading import StreamingLoad
from gridcarbon.streaming.runner import catch_up, read_inbox, start

API_KEY_VARIABLE = "EIA_API_KEY"
DEFAULT_QUERY = "hourly_intensity"

_GATE_LIMITS = ("max_age_hours", "max_imputed_share", "max_outside_share")


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = dict(setting.split("=", 1) for setting in options.conf)
    return options.run(build_session(options.master, settings), options) or 0


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules that take a session and a folder, by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(entry.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                found[name] = function
    return dict(sorted(found.items()))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = available_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Load new pulls, check every layer and publish the marts."""
    warehouse = _create_warehouse(spark, options)
    factors = _factors(spark, options)
    feed = _fetch_feed(spark, options)
    report = refresh(
        warehouse, feed, factors, options.window_days, **_build_options(options)
    )
    _show_report(report.pulls.orderBy("pulled_at", ascending=False))
    return _report_build_result(spark, report.build)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Archive and load new pulls, without building the models."""
    pulls = ingest_pulls(
        _create_warehouse(spark, options),
        _fetch_feed(spark, options),
        options.window_days,
    )
    _show_report(pulls.orderBy("pulled_at", ascending=False))


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Archive and load recorded API pages."""
    pages = ParquetTable(spark, options.pages, API_PAGE).read()
    _show_report(
        sync_pages(_create_warehouse(spark, options), pages).groupBy("outcome").count()
    )


def _build(spark: SparkSession, options: Namespace) -> int:
    """Check, build and publish the models from the stored table, or from another."""
    warehouse = _create_warehouse(spark, options)
    stored = warehouse.readings.snapshot()
    source = ParquetTable(spark, options.source, READING) if options.source else stored
    report = build_models(
        warehouse, source, _factors(spark, options), **_build_options(options)
    )
    return _report_build_result(spark, report)


def _release(spark: SparkSession, options: Namespace) -> int:
    """Put a new edition of the emission factors in force, unless it is unfit."""
    release = release_factor_file(_create_warehouse(spark, options), options.factors)
    print(release)
    return 1 if release.reasons else 0


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Publish a copy of the readings, and its mart, with units, spikes and stuck values mended."""
    warehouse = _create_warehouse(spark, options)
    cleaned = publish_cleaned(
        warehouse, warehouse.readings.read(), _factors(spark, options)
    )
    _show_report(cleaned.groupBy("fault").count())


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Load the same pulls twice, and fail if the second load changes anything."""
    load = partial(
        ingest_pulls, feed=_fetch_feed(spark, options), window_days=options.window_days
    )
    _show_report(audit_idempotency(_create_warehouse(spark, options), load))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep the stored table and the marts current as feed files arrive in a folder."""
    warehouse = _create_warehouse(spark, options)
    factors = _factors(spark, options)
    job = StreamingLoad(warehouse, factors, options.window_days, options.respondents)
    feed = read_inbox(Folder(spark, options.inbox), FEED_RECORD)
    if options.every:
        start(job, feed, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        catch_up(job, feed)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Fill the stored table from a JSON archive of pulls, as it was known at some moment."""
    archive = PullArchive(Folder(spark, options.archive))
    replay_archive(
        archive, _create_warehouse(spark, options).readings, options.as_of or utc_now()
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Fill an empty stored table from a Parquet export or from a database table."""
    if options.export:
        export = ParquetTable(spark, options.export, READING).read()
    else:
        export = _create_database(spark).read_table(options.table, "period")
    restore_export(_create_warehouse(spark, options), export)


def _deliver(spark: SparkSession, options: Namespace) -> None:
    """Copy the stored marts to the database that dashboards read."""
    marts = _create_warehouse(spark, options).marts
    database = _create_database(spark)
    if not marts.hourly.snapshot().version:
        raise SystemExit(f"No marts have been built in {options.warehouse}")
    for name, snapshot in marts.snapshots().items():
        table = snapshot.table
        target = f"{options.schema}.{name}"
        rows = cast_decimals_to_double(snapshot.read().select(*table.schema.names))
        if options.since:
            database.replace_since(target, rows, table.time_column, options.since)
        else:
            database.replace_table(target, rows)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema_prefix, options.buckets)


def _factors(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.factors:
        return read_factor_csv(spark, options.factors)
    in_force = _create_warehouse(spark, options).marts.recipe()
    return in_force.factors if in_force else get_builtin_factors(spark)


def _build_options(options: Namespace) -> dict:
    limits = {name: getattr(options, name) for name in _GATE_LIMITS}
    gate = Gate(options.run_at or utc_now(), **limits) if options.gate else None
    return {"respondents": options.respondents, "gate": gate}


def _fetch_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.feed:
        return ParquetTable(spark, options.feed, FEED_RECORD).read()
    if not (api_key := os.environ.get(API_KEY_VARIABLE)):
        raise SystemExit(
            f"Give --feed, or set {API_KEY_VARIABLE} to download the window"
        )
    return pull_window(
        spark, DownloadConfig(HttpPageFetcher(api_key)), utc_now(), options.window_days
    )


def _create_database(spark: SparkSession) -> Database:
    if not (url := spark.conf.get(URL_SETTING, None)):
        raise SystemExit(f"Set {URL_SETTING} to the JDBC address of the database")
    return Database(spark, url)


def _report_build_result(spark: SparkSession, build: BuildReport) -> int:
    _show_report(build.summary(spark))
    return 0 if build.marts_published else 1


def _show_report(report: DataFrame) -> None:
    report.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gridcarbon", description="Carbon intensity of electricity grids"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting, as KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored, rated, windowed, fed, built = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of the tables and archives"
    )
    stored.add_argument(
        "--schema-prefix", default="", help="prefix for the catalog schemas"
    )
    stored.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of a new warehouse"
    )
    rated.add_argument(
        "--factors", help="CSV of factors; by default those in force, or built-in"
    )
    built.add_argument(
        "--respondents", nargs="+", help="operator codes to build; by default all"
    )
    built.add_argument(
        "--gate", action="store_true", help="publish marts only within the limits"
    )
    built.add_argument(
        "--run-at", type=datetime.fromisoformat, help="UTC time; by default now"
    )
    for limit in _GATE_LIMITS:
        flag = f"--{limit.replace('_', '-')}"
        built.add_argument(
            flag, type=float, default=getattr(Gate, limit), help="%(default)s"
        )
    windowed.add_argument("--window-days", type=int, default=WINDOW_DAYS)
    fed.add_argument(
        "--feed", help="Parquet feed records; by default the window is downloaded"
    )

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.removeprefix("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    query = command(_query)
    names = list(available_queries())
    query.add_argument(
        "name",
        nargs="?",
        default=DEFAULT_QUERY,
        choices=names,
        metavar="name",
        help="%(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    query.add_argument("--rows", type=int, default=20, help="number of rows to show")

    command(_refresh, stored, fed, windowed, rated, built)
    command(_ingest, stored, fed, windowed)
    command(_audit, stored, fed, windowed)
    command(_sync, stored).add_argument(
        "--pages", required=True, help="Parquet API pages"
    )
    command(_build, stored, rated, built).add_argument(
        "--source", help="other Parquet readings"
    )
    command(_release, stored).add_argument(
        "--factors", required=True, help="CSV of the factors"
    )
    command(_repair, stored, rated)

    deliver = command(_deliver, stored)
    deliver.add_argument("--schema", default="marts", help="database schema")
    deliver.add_argument(
        "--since", type=datetime.fromisoformat, help="send only hours from then"
    )

    stream = command(_stream, stored, windowed, rated)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet feed files arrive"
    )
    stream.add_argument(
        "--respondents", nargs="+", help="operators in the marts; by default all"
    )
    stream.add_argument(
        "--every", help='such as "5 minutes"; by default catch up and stop'
    )

    replay = command(_replay, stored)
    replay.add_argument("--archive", required=True, help="folder of archived pulls")
    replay.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time; by default now"
    )

    origin = command(_restore, stored).add_mutually_exclusive_group(required=True)
    origin.add_argument("--export", help="Parquet export of the stored table")
    origin.add_argument(
        "--table", help=f"table in the database that {URL_SETTING} names"
    )
    return parser
