"""The command line: ``python -m tallyhouse --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import Policy
from tallyhouse.jobs import fx_corrections, ledger_updates, publish, readmit, update
from tallyhouse.jobs.load import IntegrityError, load
from tallyhouse.queries.catalog import all_queries
from tallyhouse.session import build_session
from tallyhouse.sources import layouts
from tallyhouse.sources.extracts import ExtractError, Extracts
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feeds import Feed


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from the eight extracts."""
    extracts = Extracts(spark, args.input)
    policy = Policy(strict=args.strict, legacy=args.legacy)
    return load(extracts, TableStore(spark, args.warehouse), policy=policy).summary()


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a folder of new quotes, ledger deliveries and app uploads to the warehouse."""
    return update.counts_with_totals(
        update.update(TableStore(spark, args.warehouse), Extracts(spark, args.input))[
            -1
        ]
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge late ledger deliveries into the warehouse."""
    deliveries = Extracts(spark, args.input)[layouts.LEDGER_DELIVERIES]
    return ledger_updates.merge_deliveries(
        TableStore(spark, args.warehouse), deliveries, origin=args.input
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply new or corrected exchange quotes to the warehouse."""
    quotes = Extracts(spark, args.input)[layouts.FX_QUOTES]
    return fx_corrections.apply_fx_corrections(
        TableStore(spark, args.warehouse), quotes, origin=args.input
    )


def _readmit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair customers rejected for their country, and load what was quarantined with them."""
    return readmit.readmit(
        TableStore(spark, args.warehouse), Extracts(spark, args.input)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the ten standard reports."""
    return publish.publish_reports(
        TableStore(spark, args.warehouse), TableStore(spark, args.reports), args.legacy
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL on the tables of a warehouse or report folder."""
    return publish.run_sql(TableStore(spark, args.warehouse), args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the tables that merges and streams have scattered over many folders."""
    with TableStore(spark, args.warehouse).transaction() as transaction:
        for name in transaction:
            transaction.compact(name)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any query by name."""
    query = all_queries()[args.name]
    feeds = [Feed(folder, args.files_per_batch, args.poll) for folder in args.feed]
    arguments = (
        [spark, args.input, args.out, *feeds]
        if args.out or feeds
        else [spark, args.input]
    )
    options = {"retrain": False} if args.saved_model else {}
    try:
        inspect.signature(query).bind(*arguments, **options)
    except TypeError:
        raise argparse.ArgumentError(
            None, f"{args.name} has no use for one of these options"
        ) from None
    return query(*arguments, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build and analyse a banking warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries that can be run by name.")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        for name in positionals:
            options.add_argument(name)
        options.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        options.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        options.set_defaults(action=action)
        return options

    legacy = {
        "action": "store_true",
        "help": "reproduce the figures published before the migration",
    }
    refresh = command(_refresh, "input", "warehouse")
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on an orphan row instead of quarantining it",
    )
    refresh.add_argument("--legacy", **legacy)
    command(_update, "input", "warehouse")
    command(_merge, "input", "warehouse")
    command(_restate, "input", "warehouse")
    command(_readmit, "input", "warehouse")
    command(_publish, "warehouse", "reports").add_argument("--legacy", **legacy)
    command(_sql, "warehouse", "statement")
    command(_compact, "warehouse")
    run = command(_run)
    run.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    run.add_argument("input")
    run.add_argument(
        "--out",
        metavar="FOLDER",
        help="where the query keeps its tables, models or stream progress",
    )
    run.add_argument(
        "--feed",
        action="append",
        default=[],
        metavar="FOLDER",
        help="a live feed, once for each that the query reads",
    )
    run.add_argument(
        "--poll",
        metavar="INTERVAL",
        help="keep watching the feed, for example every '1 minute'",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        default=Feed.files_per_batch,
        help="the largest batch of a feed",
    )
    run.add_argument(
        "--saved-model",
        action="store_true",
        help="score with the model in --out instead of training",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        result = args.action(build_session(), args)
    except (argparse.ArgumentError, ExtractError, IntegrityError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
