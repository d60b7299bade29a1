"""Command-line interface for running the batch jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.clients.connectors import SETTING_NAMES, Connector, WriteSettings
from docferry.clients.protocols import ModelFactory
from docferry.clients.web import Endpoint, HostedModel, SearchService, no_credentials
from docferry.operators.bulk import BulkWriter
from docferry.plans.arguments import (
    InvalidArguments,
    JobArguments,
    upsert_arguments,
    versioned_arguments,
)
from docferry.plans.exports import parse_export_records
from docferry.plans.reindex import reindex, reindex_by_upsert
from docferry.queries.catalog import all_queries
from docferry.sinks.remote_indexes import ConnectorIndex, ServiceIndex
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from docferry.sinks.target import (
    IndexTarget,
    RunReport,
    StrictWriteAborted,
    UnsupportedWrite,
)
from docferry.sources.collection import read_collection, schema_from_file
from docferry.sources.json_lines import read_lines
from docferry.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

JSON_LINES = "json-lines"

# Maps each command to its (argument parser, job function, Parquet index class).
_JOBS = {
    "reindex": (versioned_arguments, reindex, VersionedIndex),
    "upsert": (upsert_arguments, reindex_by_upsert, UpsertIndex),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success, 1 on failure or 2 for invalid arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docferry").setLevel(logging.INFO)
    try:
        options.run(options)
    except (InvalidArguments, UnsupportedWrite) as error:
        log.error("rejected: %s", error)
        return 2
    except StrictWriteAborted as error:
        _print_report(error.report)
        return 1
    except Exception:
        log.exception("the %s command failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docferry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (_, job, _) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(run=_run_job)
        _add_job_options(job_parser)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; otherwise it is previewed"
    )
    query_parser.set_defaults(run=_run_query)
    list_parser = subparsers.add_parser("queries", help="List the ready-made queries.")
    list_parser.set_defaults(run=_list_queries)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "KEY=VALUE",
    }
    import_kwargs = {"type": _import_object, "metavar": "MODULE:NAME"}

    add = parser.add_argument_group("source").add_argument
    add("--source", help="the path of the collection, if its format takes one")
    add(
        "--source-format",
        default="parquet",
        help=f"a Spark data source, or {JSON_LINES}",
    )
    add("--source-option", **key_value_kwargs)
    add(
        "--source-schema",
        help="a schema file in Spark's JSON notation; else it is inferred",
    )
    add(
        "--sequence",
        help="the column that orders records; else record_id or a hash of the record",
    )

    add = parser.add_argument_group("run").add_argument
    add("--states", required=True, help="a comma list")
    add(
        "--countries",
        help="a comma list; reindex needs one, and also knows 'all' and 'ROW'",
    )
    add(
        "--from-date",
        help="a number like the stored dates for reindex, an ISO time for upsert",
    )
    add("--to-date", help="likewise; exclusive for reindex, inclusive for upsert")
    add("--mode", default="default", help="default, dry or fragile")
    add("--index-mode", help="DEFAULT or WITH_EMBEDDING")
    add("--batch-size", help="documents per call to the search service or connector")
    add("--model-batch-size", help="documents per call to the model")

    group = parser.add_argument_group("target")
    add_exclusive = group.add_mutually_exclusive_group(required=True).add_argument
    add = group.add_argument
    add_exclusive("--table", help="the folder of a Parquet index")
    add_exclusive("--service-url", help="the bulk endpoint of a search service")
    add_exclusive("--connector", help="a Spark data source to append to")
    add("--seed", help="a Parquet index that a new --table starts from")
    add("--index", help="the name of the index in the search service or connector")
    add("--service-credentials", default=no_credentials, **import_kwargs)
    add("--connector-option", **key_value_kwargs)
    add(
        "--connector-name",
        help=f"the connector's option for one of the settings: {', '.join(SETTING_NAMES)}",
        **key_value_kwargs | {"metavar": "SETTING=OPTION"},
    )
    add("--reports", help="the folder for reports; a --table has one beside it")

    group = parser.add_argument_group("model")
    add_exclusive = group.add_mutually_exclusive_group().add_argument
    add_exclusive("--model-url", help="the endpoint of a hosted model")
    add_exclusive("--model-factory", **import_kwargs)
    group.add_argument("--model-credentials", default=no_credentials, **import_kwargs)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _import_object(name: str) -> object:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from error


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _run_job(options: argparse.Namespace) -> None:
    parse_arguments, job, index_class = _JOBS[options.command]
    arguments = parse_arguments(vars(options))
    model_factory = _model(options, arguments)
    if options.table:
        seed = (
            read_collection(_get_spark_session(), options.seed)
            if options.seed
            else None
        )
        target = index_class(
            _get_spark_session(), options.table, seed, reports_path=options.reports
        )
    else:
        target = _build_remote_index(options)
    with scratch_scope(_get_spark_session()):
        records = _read_records(options, arguments, target)
        records, sequence_col = _with_sequence(records, options.sequence)
        _print_report(job(records, arguments, target, model_factory, sequence_col))


def _model(options: argparse.Namespace, arguments: JobArguments) -> ModelFactory | None:
    if options.model_url:
        return partial(
            HostedModel, Endpoint(options.model_url, options.model_credentials)
        )
    if arguments.embeds and not options.model_factory:
        raise InvalidArguments("embedding needs --model-url or --model-factory")
    return options.model_factory


def _build_remote_index(options: argparse.Namespace) -> IndexTarget:
    if not options.reports:
        raise InvalidArguments("--service-url and --connector need --reports")
    if options.connector:
        return _build_connector_index(options)
    if not options.index:
        raise InvalidArguments("--service-url needs --index")
    client_factory = partial(
        SearchService, Endpoint(options.service_url, options.service_credentials)
    )
    return ServiceIndex(options.index, BulkWriter(client_factory), options.reports)


def _build_connector_index(options: argparse.Namespace) -> IndexTarget:
    if (options.command, options.mode) == ("reindex", "default"):
        raise InvalidArguments(
            "a connector cannot go on past conflicts; use --mode fragile"
        )
    try:
        connector = Connector.data_source(
            options.connector, dict(options.connector_name)
        )
    except ValueError as error:
        raise InvalidArguments(error) from None
    if options.index and "target" not in connector.option_names:
        raise InvalidArguments("--index needs --connector-name target=OPTION")
    settings = WriteSettings(target=options.index)
    return ConnectorIndex(
        connector, dict(options.connector_option), options.reports, settings
    )


def _read_records(
    options: argparse.Namespace, arguments: JobArguments, target: IndexTarget
) -> DataFrame:
    spark = _get_spark_session()
    path = options.source
    should_write = arguments.mode != "dry"
    schema = (
        schema_from_file(spark, options.source_schema)
        if options.source_schema
        else None
    )
    if options.source_format == JSON_LINES:
        return parse_export_records(
            read_lines(spark, path), target, schema, dry=not should_write
        )

    reader_options = dict(options.source_option)
    records = read_collection(
        spark, path, options.source_format, schema, reader_options
    )
    if should_write and options.table and not records.inputFiles():
        # A Parquet index scans its input twice, and a live source could change between scans.
        return materialize(arguments.selection.apply(records), "selected")
    return records


def _with_sequence(
    records: DataFrame, sequence_col: str | None
) -> tuple[DataFrame, str]:
    """Return the records and their ordering column name.

    Falls back to `record_id`, then to a record hash so that ties are broken deterministically.
    """
    if sequence_col or "record_id" in records.columns:
        return records, sequence_col or "record_id"
    return (
        records.withColumn("record_hash", F.xxhash64(F.to_json(F.struct("*")))),
        "record_hash",
    )


def _print_report(report: RunReport) -> None:
    print(json.dumps(report.summary()))


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries().get(options.name)
    if query is None:
        raise InvalidArguments(
            f"there is no query {options.name!r}; see `docferry queries`"
        )
    with scratch_scope(_get_spark_session()):
        result = query(_get_spark_session(), options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:34}{_get_docstring_summary(query)}")
