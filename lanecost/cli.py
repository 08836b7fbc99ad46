"""Command-line interface to refresh, query, incrementally update or stream into a workspace."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from lanecost.errors import LanecostError
from lanecost.jobs.incremental import refresh_from_feed
from lanecost.jobs.refresh import STAGE_NAMES, full_refresh
from lanecost.jobs.results import saved_results
from lanecost.operators.risk.model import BoostingSettings
from lanecost.plans.catalog import TOPICS, all_queries, get_topic_queries
from lanecost.session import build_session
from lanecost.sources.schemas import EXPORT_SCHEMAS
from lanecost.sources.tables import read_parquet
from lanecost.sources.workspace import FACTS, Workspace
from lanecost.streaming import items, orders, requests
from lanecost.streaming.feeds import FileStreamSource

STREAMS = {
    "facts": items.stream_facts,
    "corridors": items.stream_corridors,
    "payments": orders.stream_payments,
    "outcomes": orders.stream_outcomes,
    "daily_problems": orders.stream_daily_problems,
    "scores": requests.stream_scores,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. User-fixable errors are printed without a stack trace."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lanecost").setLevel(logging.INFO)
    try:
        args.run(args)
    except LanecostError as error:
        print(f"lanecost: {error}", file=sys.stderr)
        return 1
    return 0


def _run_refresh(args: argparse.Namespace) -> None:
    full_refresh(
        build_session(args.master),
        args.raw_dir,
        args.workspace,
        only=args.stage or STAGE_NAMES,
        force=args.force,
        file_names=dict(args.file),
        boosting=BoostingSettings(
            args.trees, args.max_depth, tasks=args.tasks, max_rows=args.max_rows
        ),
    ).show(truncate=False)


def _show_results(args: argparse.Namespace) -> None:
    results = saved_results(Workspace(build_session(args.master), args.workspace))
    results.overview.show(truncate=False, vertical=True)
    for name, table in results.tables.items():
        print(name)
        table.orderBy(table.columns[0]).show(table.count(), truncate=False)


def _list_superseded(args: argparse.Namespace) -> None:
    for path in Workspace(build_session(args.master), args.workspace).superseded():
        print(path)


def _list_queries(_: argparse.Namespace) -> None:
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_update(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    refresh_from_feed(
        read_parquet(spark, args.updates, "order_updates"), args.workspace
    )
    if args.compact:
        workspace = Workspace(spark, args.workspace)
        workspace.merged_orders().compact()
        workspace.table(FACTS).compact()


def _run_stream(args: argparse.Namespace) -> None:
    workspace = Workspace(build_session(args.master), args.workspace)
    STREAMS[args.name](
        workspace, FileStreamSource(args.inbox, args.files_per_batch, args.interval)
    ).awaitTermination()


def _parse_table_file_arg(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in EXPORT_SCHEMAS or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of: {', '.join(EXPORT_SCHEMAS)}"
        )
    return table, file_name


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanecost", description="Delivery economics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh = commands.add_parser(
        "refresh", help="run the stages from raw CSV files to reports and model"
    )
    refresh.add_argument(
        "raw_dir", help="folder with one <table>.csv file or folder per table"
    )
    refresh.add_argument("workspace", help="output folder")
    refresh.add_argument(
        "--stage",
        action="append",
        choices=STAGE_NAMES,
        help="run only this stage; repeatable",
    )
    refresh.add_argument(
        "--force", action="store_true", help="run stages even if they are up to date"
    )
    refresh.add_argument(
        "--file",
        action="append",
        default=[],
        type=_parse_table_file_arg,
        metavar="TABLE=NAME",
        help="another file name",
    )
    refresh.add_argument(
        "--trees",
        type=int,
        default=BoostingSettings.trees,
        help="trees in the risk model",
    )
    refresh.add_argument(
        "--max-depth",
        type=int,
        default=BoostingSettings.max_depth,
        help="their largest depth",
    )
    refresh.add_argument(
        "--max-rows",
        type=int,
        default=BoostingSettings.max_rows,
        help="most rows to learn from",
    )
    refresh.add_argument(
        "--tasks",
        type=int,
        default=BoostingSettings.tasks,
        help="tasks that share those rows",
    )
    refresh.set_defaults(run=_run_refresh)

    results = commands.add_parser(
        "results", help="show what a refresh stored, without running any job again"
    )
    results.add_argument("workspace")
    results.set_defaults(run=_show_results)

    superseded = commands.add_parser(
        "superseded", help="list the old versions that a retention policy may remove"
    )
    superseded.add_argument("workspace")
    superseded.set_defaults(run=_list_superseded)

    commands.add_parser("list", help="describe the queries").set_defaults(
        run=_list_queries
    )

    query = commands.add_parser("query", help="run one query")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="a workspace, or a folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    query.add_argument("--rows", type=int, default=20, help="rows to print")
    query.set_defaults(run=_run_query)

    update = commands.add_parser(
        "update", help="apply order versions to the stored facts and corridor report"
    )
    update.add_argument("updates", help="Parquet file or folder of order versions")
    update.add_argument("workspace")
    update.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the tables, so that reading is a scan",
    )
    update.set_defaults(run=_run_update)

    stream = commands.add_parser(
        "stream", help="keep a live_<name> table current from arriving files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument("workspace")
    stream.add_argument(
        "--interval",
        help="keep running, with a batch this often; without it, catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    stream.set_defaults(run=_run_stream)
    return parser
