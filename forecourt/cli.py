"""Command-line interface. Shop and output locations are folders, or databases if they start with ``jdbc:``."""

import json
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from itertools import groupby, islice
from operator import attrgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import JOBS
from forecourt.operators.changes import change_messages
from forecourt.plans.dashboard import dashboard
from forecourt.plans.erasure import erase_deleted_accounts, retain_account_changes
from forecourt.plans.ingest import ingest
from forecourt.plans.loading import load_inventory, load_orders
from forecourt.plans.refresh import refresh
from forecourt.plans.view_store import ServingDatabase, ViewFolder
from forecourt.schemas import DETAILS, ORDERS, SHOP_TABLES, LoadDatePolicy
from forecourt.session import build_session
from forecourt.sources.database import Database, ShopDatabase
from forecourt.sources.exports import open_shop, read_change_log, stream_change_log
from forecourt.sources.lake import Lake
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.shop import Shop
from forecourt.sources.speed_table import SpeedDatabase
from forecourt.sources.topics import (
    DETAIL_TOPIC,
    ORDER_TOPIC,
    read_kafka_topic,
    read_topic,
    stream_kafka_topic,
    stream_topic,
    topic_name,
)
from forecourt.sources.uploads import read_upload_folder
from forecourt.streaming.feeds import start_kafka_feed
from forecourt.streaming.pairs import BusyOrders
from forecourt.streaming.runner import (
    EVERY_FIVE_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    start_parquet_sink,
)
from forecourt.streaming.speed import speed_table, start_speed_view
from forecourt.streaming.traced import start_topic_feed

_TABLES_BY_NAME = {table.name: table for table in SHOP_TABLES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    args.command(
        spark or build_session(master=args.master, settings=dict(args.conf)), args
    )


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest the six tables, then publish the day's product and user views."""
    database = _connect_if_jdbc(spark, args, args.output)
    output = ServingDatabase(database) if database else ViewFolder(spark, args.output)
    print(
        json.dumps(
            refresh(
                _resolve_shop(spark, args),
                Lake(spark, args.lake),
                output,
                args.day,
                args.stamp,
            )
        )
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest one table's new rows into the lake."""
    written = ingest(
        _resolve_shop(spark, args),
        Lake(spark, args.lake),
        _TABLES_BY_NAME[args.table],
        args.day,
        args.stamp,
    )
    print(json.dumps({args.table: written}))


def _cmd_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish CDC events as flattened messages, one topic per table."""
    changes = stream_change_log(spark, args.changes)
    if args.kafka:
        query = start_kafka_feed(changes, args.kafka, args.folder, _get_trigger(args))
    elif args.partitions:
        query = start_topic_feed(
            changes, args.folder, _get_trigger(args), args.partitions
        )
    else:
        query = start_parquet_sink(
            change_messages(changes), args.folder, _get_trigger(args), "topic"
        )
    query.awaitTermination()


def _cmd_speed(spark: SparkSession, args: Namespace) -> None:
    """Stream the order and detail topics into the speed view."""
    if args.kafka:
        topic_names, read_stream, read_batch = (
            (topic_name(ORDERS), topic_name(DETAILS)),
            stream_kafka_topic,
            read_kafka_topic,
        )
    else:
        topic_names, read_stream, read_batch = (
            (ORDER_TOPIC, DETAIL_TOPIC),
            stream_topic,
            read_topic,
        )
    source = args.kafka or args.topics
    busy_orders = BusyOrders.saved(spark, args.folder) or BusyOrders.in_history(
        *(read_batch(spark, source, name) for name in topic_names)
    )
    streams = [read_stream(spark, source, name) for name in topic_names]
    sink = SpeedDatabase(_connect(spark, args, args.serve)) if args.serve else None
    start_speed_view(
        *streams,
        _resolve_shop(spark, args),
        args.folder,
        _get_trigger(args),
        sink,
        busy_orders,
    ).awaitTermination()


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print the dashboard panels for a day's speed view, and the available model and category filters."""
    database = _connect_if_jdbc(spark, args, args.view)
    store = SpeedDatabase(database) if database else speed_table(spark, args.view)
    while True:
        with scratch_scope():
            _print_panels(
                dashboard(store, args.day or _today(), args.model, args.category),
                args.rows,
            )
        if not args.every:
            return
        time.sleep(args.every)


def _print_panels(panels: DataFrame, max_rows: int | None) -> None:
    """Print panels row by row instead of collecting them, since the stock table grows with the catalogue."""
    for panel, rows in groupby(
        panels.orderBy("panel", "row_no").toLocalIterator(), attrgetter("panel")
    ):
        print(f"== {panel}")
        for row in islice(rows, max_rows):
            non_null_fields = {
                name: value
                for name, value in row.asDict().items()
                if value is not None and name != "panel"
            }
            print(json.dumps(non_null_fields, ensure_ascii=False))
        if remaining_count := sum(1 for _ in rows):
            print(f"... and {remaining_count} more")


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder's order.csv with order_detail.csv, and its inventory.csv."""
    database = _connect_if_jdbc(spark, args, args.shop)
    shop = ShopDatabase(database) if database else Lake(spark, args.shop)
    lines = read_upload_folder(spark, args.upload)
    rejected_inventory_count = (
        load_inventory(lines, shop, shop, args.report).filter("id IS NULL").count()
    )
    rejected_order_count = (
        load_orders(lines, shop, shop, args.report).filter("status <> 'ok'").count()
    )
    print(
        json.dumps(
            {
                "rejected_stock_lines": rejected_inventory_count,
                "refused_order_lines": rejected_order_count,
            }
        )
    )
    if rejected_order_count:
        raise SystemExit(f"no orders were loaded; see {args.report}/pairs")


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a lake dataset into a few large files."""
    print(
        json.dumps(
            {args.table: Lake(spark, args.lake).compact(_TABLES_BY_NAME[args.table])}
        )
    )


def _cmd_locate(spark: SparkSession, args: Namespace) -> None:
    """Print the folder of a lake table's current dataset, for other tools to read."""
    print(Lake(spark, args.lake).folder(_TABLES_BY_NAME[args.table]))


def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the lake without the personal data of deleted accounts, and list the old folders to remove."""
    lake = Lake(spark, args.lake)
    retain_account_changes(read_change_log(spark, args.changes), lake)
    print(json.dumps({"folders_to_remove": erase_deleted_accounts(lake)}))


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or replay over a data folder."""
    result = JOBS[args.job](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file that maps each JDBC URL to its options, such as user and password",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_command = add_command("refresh", _cmd_refresh)
    ingest_command = add_command("ingest", _cmd_ingest)
    refresh_command.add_argument(
        "--output", required=True, help="where the views are published"
    )
    ingest_command.add_argument("table", choices=_TABLES_BY_NAME)
    for command in (refresh_command, ingest_command):
        command.add_argument("--shop", required=True, help="the operational tables")
        command.add_argument("--lake", required=True)
        command.add_argument(
            "--day",
            type=date.fromisoformat,
            default=_today(),
            help="today in UTC by default",
        )
        command.add_argument(
            "--keep-dates",
            dest="stamp",
            action="store_const",
            const=LoadDatePolicy.NEVER,
            help="don't date rows by their load",
        )

    command = add_command("feed", _cmd_feed)
    command.add_argument(
        "--changes",
        required=True,
        metavar="FOLDER",
        help="data folder with the change log",
    )
    command.add_argument(
        "--folder",
        required=True,
        help="holds the checkpoint and, without --kafka, the messages",
    )
    destination = command.add_mutually_exclusive_group()
    destination.add_argument("--kafka", metavar="SERVERS")
    destination.add_argument(
        "--partitions", type=int, help="write the two topics that speed --topics reads"
    )
    command.add_argument("--once", action="store_true", help="stop when caught up")

    command = add_command("speed", _cmd_speed)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS")
    source.add_argument(
        "--topics", metavar="FOLDER", help="data folder with the two topics"
    )
    command.add_argument(
        "--shop", required=True, help="where products and stock are read"
    )
    command.add_argument(
        "--folder",
        required=True,
        help="holds the checkpoint and, without --serve, the view",
    )
    command.add_argument(
        "--serve", metavar="JDBC_URL", help="write a table per day to this database"
    )
    command.add_argument("--once", action="store_true", help="stop when caught up")

    command = add_command("dashboard", _cmd_dashboard)
    command.add_argument(
        "--view", required=True, help="the speed job's --folder or --serve"
    )
    command.add_argument(
        "--day", type=date.fromisoformat, help="today in UTC by default"
    )
    command.add_argument("--model", action="append", default=[])
    command.add_argument("--category", action="append", default=[])
    command.add_argument(
        "--rows", type=int, help="rows printed per panel; all by default"
    )
    command.add_argument(
        "--every", type=float, metavar="SECONDS", help="refresh until interrupted"
    )

    command = add_command("load", _cmd_load)
    command.add_argument("upload", help="folder with the CSV files")
    command.add_argument(
        "--shop",
        required=True,
        help="the source database, or a lake that ingest doesn't feed",
    )
    command.add_argument(
        "--report",
        required=True,
        help="a new folder for the verdicts; reuse it only to resume this load",
    )

    for command in (
        add_command("compact", _cmd_compact),
        add_command("locate", _cmd_locate),
    ):
        command.add_argument("table", choices=_TABLES_BY_NAME)
        command.add_argument("--lake", required=True)

    command = add_command("erase", _cmd_erase)
    command.add_argument(
        "--changes",
        required=True,
        metavar="FOLDER",
        help="data folder with the change log",
    )
    command.add_argument("--lake", required=True)

    command = add_command("run", _cmd_run)
    command.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    command.add_argument(
        "--data",
        required=True,
        help="data folder, or a lake for jobs that read only the six tables",
    )
    command.add_argument(
        "--save",
        metavar="NEW_FOLDER",
        help="write the whole result instead of printing its first rows",
    )
    return parser


def _resolve_shop(spark: SparkSession, args: Namespace) -> Shop:
    database = _connect_if_jdbc(spark, args, args.shop)
    return ShopDatabase(database) if database else open_shop(spark, args.shop)


def _connect_if_jdbc(
    spark: SparkSession, args: Namespace, location: str
) -> Database | None:
    return _connect(spark, args, location) if location.startswith("jdbc:") else None


def _connect(spark: SparkSession, args: Namespace, url: str) -> Database:
    options_by_url = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    return Database(spark, url, options_by_url.get(url))


def _get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else EVERY_FIVE_SECONDS


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _today() -> date:
    return datetime.now(UTC).date()
