"""Generate sales, refresh and maintain a table store, and print reports from it."""

from __future__ import annotations

import functools
import inspect
import itertools
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.models import forecasting
from tallyhouse.operators import distributions, exports, profiling
from tallyhouse.operators.ranking import revenue_sort_order
from tallyhouse.plans import corrected, loading, merges, refresh, reports, upkeep
from tallyhouse.plans.fill_values import StoredFillValues
from tallyhouse.queries.catalog import all_queries
from tallyhouse.session import start_session
from tallyhouse.sources import synthetic
from tallyhouse.sources.csv_files import export_csv, read_sales_csv
from tallyhouse.sources.deliveries import new_deliveries
from tallyhouse.sources.inputs import input_path, read_input, read_sales
from tallyhouse.sources.store import MissingTableError, TableStore
from tallyhouse.streaming import ingest, landing, retention, totals
from tallyhouse.streaming.runner import StreamJob, read_feed

_REPORTS: dict[str, Callable[[TableStore, Namespace], DataFrame]] = {
    "kpis": lambda store, _: reports.kpi_report(store),
    "overview": lambda store, _: reports.overview_report(store),
    "growth": lambda store, _: reports.growth_report(store),
    "forecast": lambda store, a: reports.forecast_report(
        store, a.method, a.alpha, a.horizon
    ),
    "products": lambda store, a: reports.get_top_products(
        store.read("product_performance"), a.top
    ),
    "categories": lambda store, _: store.read("category_performance").orderBy(
        revenue_sort_order("product_category")
    ),
    "regions": lambda store, _: store.read("regional_breakdown").orderBy(
        revenue_sort_order("region")
    ),
    "regional-trend": lambda store, _: reports.regional_trend_report(store),
    "retention": lambda store, _: reports.retention_report(store),
    "customers": lambda store, _: reports.get_top_customers(store.read("clv")),
    "value-histogram": lambda store, _: distributions.compute_clv_histogram(
        store.read("clv")
    ),
    "value-by-tenure": lambda store, _: distributions.compute_clv_tenure_distribution(
        store.read("clv")
    ),
    "leaderboard": lambda store, _: reports.leaderboard_report(store),
    "reconciliation": lambda store, _: refresh.reconcile_tables(
        refresh.stored_tables(store)
    ),
}

_FEED_STREAMS: dict[str, Callable[[DataFrame, TableStore, str], StreamJob]] = {
    "clean": lambda feed, store, data_dir: ingest.build_cleaning_job(
        feed,
        StoredFillValues(read_sales(store.spark, data_dir), store, ingest.CLEAN_TABLE),
        store,
    ),
    "price-alerts": lambda feed, store, data_dir: ingest.price_alerts(
        feed, read_input(store.spark, data_dir, "product_catalog"), store
    ),
    "monthly-revenue": lambda feed, store, _: totals.monthly_revenue(feed, store),
    "customer-value": lambda feed, store, _: totals.customer_value(feed, store),
    "leaderboard": lambda feed, store, _: totals.leaderboard(feed, store),
    "quality": lambda feed, store, _: totals.quality_monitor(feed, store),
    "retention": lambda feed, store, _: retention.cohort_retention(feed, store),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or start_session(args.master), args
        )
    except (ValueError, MissingTableError, FileExistsError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write seeded example sales as CSV files."""
    sales = synthetic.generate_sales(
        synthetic.build_example_market(spark), args.rows, args.seed
    )
    written = export_csv(sales, args.csv)
    _show_table(profiling.profile_nulls(written), args)
    _show_table(profiling.preview_rows(written), args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean the sales in CSV files and replace the ten tables of a store."""
    report = refresh.refresh_from_csv(spark, args.csv, args.store, args.by_month)
    print(f"read {report.rows_read} rows")
    for name, rows in report.rows_written.items():
        print(f"wrote {rows} rows to {name}")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print a report from a refreshed store."""
    _show_table(_REPORTS[args.name](TableStore(spark, args.store), args), args)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the tables of a store with their columns."""
    store = TableStore(spark, args.store)
    for name in store.names():
        print(f"{name}: {', '.join(store.read(name).columns)}")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over any tables of a store."""
    _show_table(TableStore(spark, args.store).sql(args.statement), args)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Carry new sales and corrections into the ten tables, and so into every report."""
    store = TableStore(spark, args.store)
    raw = read_sales(spark, args.data_dir)
    arrivals = functools.partial(
        new_deliveries, store, anew=not upkeep.is_started(store)
    )
    with (
        arrivals("update_feed", args.data_dir, "sales_feed") as feed,
        arrivals("update_corrections", args.data_dir, "order_corrections") as changes,
    ):
        for first_month in upkeep.quarterly_runs(raw, feed, changes, store):
            print(f"took in the quarter from {first_month}")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the feed's new records to the store's fact table."""
    store = TableStore(spark, args.store)
    with new_deliveries(store, "load", args.data_dir, "sales_feed") as feed:
        loading.update_fact_table(read_sales(spark, args.data_dir), feed, store)
    _show_table(loading.load_log(store).orderBy("run_month"), args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed into the store's current customer and month tables."""
    store = TableStore(spark, args.store)
    raw = read_sales(spark, args.data_dir)
    with new_deliveries(store, "merge", args.data_dir, "sales_feed") as feed:
        merges.update_customer_table(raw, feed, store)
        merges.update_month_table(raw, feed, store)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Apply the order corrections to the store's sales history and its two summaries."""
    store = TableStore(spark, args.store)
    raw = read_sales(spark, args.data_dir)
    with new_deliveries(
        store, "correct", args.data_dir, "order_corrections"
    ) as corrections:
        corrected.correct_summaries(raw, corrections, store)


def _diff(spark: SparkSession, args: Namespace) -> None:
    """Store the rows that differ between two full CSV exports as the table export_changes."""
    older = read_sales_csv(spark, args.older_csv)
    newer = read_sales_csv(spark, args.newer_csv)
    changes = exports.export_changes(older, newer)
    rows = TableStore(spark, args.store).write("export_changes", changes)
    print(f"wrote {rows} rows to export_changes")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the store current from the feed."""
    feed = read_feed(spark, input_path(args.data_dir, "sales_feed"))
    job = _FEED_STREAMS[args.name](feed, TableStore(spark, args.store), args.data_dir)
    job.start(args.every).awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load each branch CSV file once as it lands in a folder."""
    job = landing.build_csv_ingest_job(args.folder, TableStore(spark, args.store))
    job.start(args.every).awaitTermination()


def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries by topic, with what each returns."""
    for module, queries in itertools.groupby(all_queries().values(), inspect.getmodule):
        print(f"\n{module.__name__}: {module.__doc__}")
        for query in queries:
            print(f"  {query.__name__}: {query.__doc__}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_table(result, args)


def _show_table(table: DataFrame, args: Namespace) -> None:
    table.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--show", type=int, default=100, help="the most rows to print")
    parser.add_argument(
        "--verbose", action="store_true", help="log every write to the store"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *operands: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        about = command.__doc__
        own = commands.add_parser(
            command.__name__.lstrip("_"), help=about, description=about
        )
        own.set_defaults(command=command)
        if names:
            own.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for operand in operands:
            own.add_argument(operand)
        return own

    generate = add(_generate, "csv")
    generate.add_argument("--rows", type=int, default=12_000)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add(_refresh, "csv", "store").add_argument(
        "--by-month",
        action="store_true",
        help="partition the two tables with a row per sale",
    )
    add(_tables, "store")
    add(_sql, "store", "statement")
    add(_diff, "older_csv", "newer_csv", "store")

    report = add(_report, "store", names=list(_REPORTS))
    report.add_argument(
        "--top", type=int, choices=reports.TOP_PRODUCT_COUNTS, default=15
    )
    methods = forecasting.METHODS
    report.add_argument("--method", nargs="+", choices=methods, default=methods)
    report.add_argument("--alpha", type=float, default=forecasting.DEFAULT_ALPHA)
    report.add_argument("--horizon", type=int, default=forecasting.DEFAULT_HORIZON)

    for command in (_update, _load, _merge, _correct):
        add(command, "data_dir", "store")

    stream = add(_stream, "data_dir", "store", names=list(_FEED_STREAMS))
    for own in (stream, add(_watch, "folder", "store")):
        own.add_argument(
            "--every", help='keep running, with a batch every "5 minutes" or so'
        )

    add(_queries)
    query = add(_query, "data_dir", names=sorted(all_queries()))
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser
