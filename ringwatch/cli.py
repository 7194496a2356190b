"""Command-line interface: ``python -m ringwatch COMMAND ...``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from ringwatch.errors import RingwatchError
from ringwatch.execution import create_literal_df, time_limit
from ringwatch.functions.phrases import FILLER_WORDS
from ringwatch.jobs import graph, ingest, lookup, merge, model_store, saved_queries
from ringwatch.jobs.workflow import ALL_STAGES, Workflow
from ringwatch.operators import diagnosis, linking, topology, translation
from ringwatch.operators.admission import DEFAULT_LIMITS
from ringwatch.operators.linking import CANDIDATE_ENTITIES, DEFAULT_RULES, LinkRules
from ringwatch.operators.sql_guard import SqlGuard
from ringwatch.plans.registry import all_queries
from ringwatch.session import build_session
from ringwatch.sources import catalog
from ringwatch.sources.csv_folder import read_deliveries
from ringwatch.sources.tables import read_table
from ringwatch.sources.warehouse import Warehouse
from ringwatch.streaming import launch

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]

_SHOWN_ROWS, _SHOWN_WIDTH = 100, 80


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringwatch").setLevel(logging.INFO)
    try:
        options.handler(
            spark or build_session(options.master, dict(options.conf)), options
        )
    except RingwatchError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringwatch", description="Card-fraud analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, else local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: CommandHandler,
        summary: str,
        reads_input: bool = False,
        uses_warehouse: bool = True,
    ):
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(
            handler=handler,
            data_dir=None,
            report_dir=None,
            model=None,
            **vars(DEFAULT_RULES),
        )
        if reads_input:
            command_parser.add_argument(
                "--data-dir", required=True, help="folder of the input tables or files"
            )
        if uses_warehouse:
            command_parser.add_argument(
                "--warehouse", required=True, help="folder of the published tables"
            )
        return command_parser

    run_cmd = _add_link_options(
        add_command(
            "run",
            _run_workflow,
            "run all stages, resuming after the finished ones",
            reads_input=True,
        )
    )
    stage_cmds = {
        name: add_command(name, _run_workflow, stage.summary, bool(stage.reads))
        for name, stage in ALL_STAGES.items()
    }
    _add_link_options(stage_cmds["graph"])
    _add_link_options(stage_cmds["cards"])
    deliver_cmd = add_command(
        "deliver",
        _process_delivery,
        "merge delivered CSV files and update graph, scores and reports",
        True,
    )
    for subparser in (run_cmd, stage_cmds["export"], deliver_cmd):
        subparser.add_argument(
            "--report-dir",
            help="folder of the CSV reports; by default 'reports' in the warehouse",
        )
    ingest_cmd = add_command(
        "ingest-files",
        _ingest_files,
        "publish the ledger from delivered CSV files",
        reads_input=True,
    )
    merge_cmd = add_command(
        "merge",
        _merge_deliveries,
        "merge delivered CSV files into the ledger and refresh the graph",
        True,
    )
    for subparser in (ingest_cmd, merge_cmd, deliver_cmd):
        subparser.add_argument(
            "--discover",
            action="store_true",
            help="keep every column that the headers name",
        )
    add_command(
        "refresh",
        _refresh_graph,
        "bring the graph up to date with merged or streamed payments",
    )
    diagnose_cmd = _add_link_options(
        add_command(
            "diagnose", _diagnose, "show each entity's fraud signal; builds no graph"
        )
    )
    diagnose_cmd.set_defaults(entities=CANDIDATE_ENTITIES)
    lookup_cmd = add_command(
        "lookup",
        _lookup,
        "list all payments of some cards, regions or domains with their devices",
    )
    for name, arg_type in (("cards", int), ("regions", int), ("domains", str.lower)):
        lookup_cmd.add_argument(f"--{name}", nargs="+", type=arg_type, default=[])
    forests_cmd = add_command("forests", _list_model_versions, "list the saved forests")
    forests_cmd.add_argument(
        "--use", type=int, metavar="VERSION", help="first put this one into use"
    )
    features_cmd = add_command(
        "node-features",
        _compute_node_features,
        "derive the node features of any graph",
        uses_warehouse=False,
    )
    features_cmd.add_argument(
        "--nodes", required=True, help="Parquet table with one row per node"
    )
    features_cmd.add_argument(
        "--edges", required=True, help="Parquet table with one row per undirected edge"
    )
    features_cmd.add_argument(
        "--columns",
        nargs=3,
        default=["id", "src", "dst"],
        metavar=("NODE", "END", "OTHER_END"),
    )
    sql_cmd = add_command(
        "sql", _run_sql, "answer one read-only query on the core tables"
    )
    sql_cmd.add_argument("statement")
    ask_cmd = add_command(
        "ask",
        _answer_question,
        "translate a question into SQL and answer it through the guard",
    )
    ask_cmd.add_argument("question")
    ask_cmd.add_argument(
        "--data-dir",
        help="folder with checked questions to learn further wordings from",
    )
    questions_cmd = add_command(
        "questions",
        _answer_questions,
        "translate and answer all waiting questions",
        reads_input=True,
    )
    for subparser in (ask_cmd, questions_cmd):
        subparser.add_argument(
            "--model",
            type=resolve_name,
            metavar="MODULE:FUNCTION",
            help="translates other questions",
        )
    saved_queries_cmd = add_command(
        "saved-queries",
        _run_saved_queries,
        "run the harmless saved queries and refuse the rest",
        True,
    )
    add_command("tables", _tables, "list the current folders of every table as JSON")

    stream_cmd = add_command(
        "stream",
        _run_stream,
        "keep tables current from a folder of arriving Parquet files",
    )
    stream_cmd.add_argument("job", choices=launch.JOB_NAMES)
    stream_cmd.add_argument(
        "--source", required=True, help="folder that the job's feed arrives in"
    )
    stream_cmd.add_argument(
        "--devices", help="folder of the device feed, for link-keys and alerts"
    )
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when no input is left"
    )

    query_cmd = add_command(
        "query",
        _run_named_query,
        "compute one of the ready-made queries",
        reads_input=True,
        uses_warehouse=False,
    )
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    for subparser in (sql_cmd, ask_cmd, query_cmd, lookup_cmd, features_cmd):
        subparser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; else its start is shown",
        )
    for subparser in (sql_cmd, ask_cmd, questions_cmd, saved_queries_cmd):
        subparser.add_argument(
            "--max-seconds",
            type=float,
            help="time after which a statement is cancelled; else none",
        )
        subparser.add_argument(
            "--any-cost",
            action="store_true",
            help="admit joins without keys at any size",
        )
    return parser


def _add_link_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--entities", nargs="+", metavar="COLUMN", help="columns that link payments"
    )
    parser.add_argument(
        "--window-days",
        type=int,
        help="length of the time windows that links stay within",
    )
    parser.add_argument("--max-group-size", type=int, help="larger groups link nothing")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _rules(options: argparse.Namespace) -> LinkRules:
    return LinkRules(
        tuple(options.entities), options.window_days, options.max_group_size
    )


def _build_sql_guard(warehouse: Warehouse, options: argparse.Namespace) -> SqlGuard:
    tables = {
        table.name: warehouse.read(table)
        for table in (catalog.TRANSACTIONS, catalog.IDENTITY)
    }
    return SqlGuard(tables, limits=None if options.any_cost else DEFAULT_LIMITS)


def _run_workflow(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    workflow = Workflow(
        warehouse, options.data_dir, _rules(options), report_dir=options.report_dir
    )
    if options.command in ALL_STAGES:
        workflow.run_stage(options.command)
    else:
        workflow.run()
        workflow.artifact_counts().show(truncate=False)


def _ingest_files(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_fn = (
        ingest.ingest_discovering if options.discover else ingest.ingest_deliveries
    )
    ingest_fn(
        Warehouse(spark, options.warehouse), read_deliveries(spark, options.data_dir)
    )


def _merge_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    merge.merge_deliveries(
        warehouse,
        read_deliveries(spark, options.data_dir, required_feeds=()),
        options.discover,
    )
    if warehouse.finished("graph"):
        graph.refresh_graph(warehouse)


def _process_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    workflow = Workflow(
        warehouse,
        link_rules=graph.stored_rules(warehouse),
        report_dir=options.report_dir,
    )
    workflow.deliver(
        read_deliveries(spark, options.data_dir, required_feeds=()), options.discover
    )


def _refresh_graph(spark: SparkSession, options: argparse.Namespace) -> None:
    graph.refresh_graph(Warehouse(spark, options.warehouse))


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    rules = _rules(options)
    link_keys_df = linking.with_link_keys(
        warehouse.read(catalog.TRANSACTIONS), warehouse.read(catalog.IDENTITY), rules
    )
    diagnosis.diagnose_entities(link_keys_df, rules).orderBy("entity").show(
        truncate=False
    )


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    _write_or_show(
        lookup.find_payments(
            warehouse, options.cards, options.regions, options.domains
        ),
        options,
    )


def _list_model_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.use is not None:
        model_store.put_in_use(warehouse, options.use)
    model_store.versions(warehouse).show(_SHOWN_ROWS, truncate=False)


def _compute_node_features(spark: SparkSession, options: argparse.Namespace) -> None:
    node_col, *endpoint_cols = options.columns
    nodes_df = spark.read.parquet(options.nodes)
    edges_df = spark.read.parquet(options.edges)
    _write_or_show(
        topology.node_features(nodes_df, edges_df, node_col, tuple(endpoint_cols)),
        options,
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    with time_limit(spark, options.max_seconds):
        _write_or_show(
            _build_sql_guard(Warehouse(spark, options.warehouse), options).query(
                options.statement
            ),
            options,
        )


def _answer_question(spark: SparkSession, options: argparse.Namespace) -> None:
    guard = _build_sql_guard(Warehouse(spark, options.warehouse), options)
    question_df = create_literal_df(spark, [(options.question,)], "question string")
    statement = _translate_questions(question_df, guard, options).first().sql_text
    if statement is None:
        raise RingwatchError(
            "The question is no total, breakdown, ranking or listing of payments that is understood."
        )
    print(statement)
    with time_limit(spark, options.max_seconds):
        _write_or_show(guard.query(statement), options)


def _answer_questions(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    guard = _build_sql_guard(warehouse, options)
    pending_df = read_table(spark, options.data_dir, "analyst_questions")
    saved_queries.answer_questions(
        warehouse,
        guard,
        _translate_questions(pending_df, guard, options),
        options.max_seconds,
    )


def _translate_questions(
    questions_df: DataFrame, guard: SqlGuard, options: argparse.Namespace
) -> DataFrame:
    filler_words = FILLER_WORDS
    if options.data_dir:
        filler_words = translation.learn_filler_words(
            read_table(questions_df.sparkSession, options.data_dir, "checked_questions")
        )
    return translation.translate(questions_df, guard, filler_words, options.model)


def _run_saved_queries(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    statements_df = read_table(spark, options.data_dir, "saved_queries")
    saved_queries.run_saved_queries(
        warehouse,
        _build_sql_guard(warehouse, options),
        statements_df,
        options.max_seconds,
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        json.dumps(
            Warehouse(spark, options.warehouse).locations(), indent=2, sort_keys=True
        )
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, stream = launch.create_stream_job(
        options.job,
        Warehouse(spark, options.warehouse),
        options.source,
        options.devices,
    )
    job.start(stream, options.interval).awaitTermination()


def _run_named_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_SHOWN_ROWS, truncate=_SHOWN_WIDTH)
