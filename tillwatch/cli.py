"""Payment-risk analytics on Apache Spark.

Specify a log as a directory or kafka://host:port/topic. Select the cluster with standard Spark settings.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tillwatch.catalog import QUERIES, describe_query
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.audit.retention import archive_old_partitions
from tillwatch.plans.ledger.payments import conform
from tillwatch.plans.ledger.recovery import replay_quarantine
from tillwatch.plans.ledger.rollup import as_partials
from tillwatch.plans.messaging.publishing import CURRENT_SCHEMA_ID, send_payments
from tillwatch.plans.risk.alerts import AlertTable, backfill
from tillwatch.schemas import INPUT_TABLES, PAYMENT_AVRO_FILE
from tillwatch.session import build_session
from tillwatch.sources.loads import Load
from tillwatch.sources.logs import (
    ALERT_LOG_PARTITIONS,
    PAYMENT_LOG_PARTITIONS,
    open_log,
)
from tillwatch.sources.payment_messages import (
    RegistrySource,
    load_registry,
    parse_payment_fields,
)
from tillwatch.streaming.consumers import run_consumers
from tillwatch.streaming.progress import ProgressTable
from tillwatch.streaming.running import Run, await_queries
from tillwatch.streaming.scoring import ScoringJob
from tillwatch.warehouse import Warehouse


def list_queries(_: Namespace) -> None:
    """List the named queries with their descriptions."""
    for name in QUERIES:
        print(f"{name:30}{describe_query(name)}")


def run_query(args: Namespace) -> None:
    """Run a named query against a snapshot directory."""
    query = QUERIES[args.name]
    thresholds = _thresholds(args)
    options = {"as_of": args.as_of} if args.as_of else {}
    if thresholds != DEFAULT_THRESHOLDS:
        options["thresholds"] = thresholds
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise ValueError(
            f"{args.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    result_df = query(build_session(), args.snapshot, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def init(args: Namespace) -> None:
    """Create any missing tables and a sample archive for trying out the history lookup."""
    _open_warehouse(args).archives.add_starter()


def score(args: Namespace) -> None:
    """Score the payment log and publish alerts, recording the progress of each batch."""
    spark = build_session()
    run_config = _run(args)
    thresholds = _thresholds(args)
    job = ScoringJob(
        open_log(
            spark, args.payment_log, PAYMENT_LOG_PARTITIONS, not args.from_beginning
        ),
        _registry(spark, args),
        open_log(spark, args.alert_log, ALERT_LOG_PARTITIONS),
        _open_warehouse(args).unscored_payments,
        run_config.part("scoring"),
        thresholds,
        ProgressTable(spark, f"{args.warehouse}/scoring_progress"),
    )
    if run_config.until_caught_up:
        job.catch_up()
    else:
        query = job.follow()
        await_queries(query, meanwhile=lambda: job.record(query))


def consume(args: Namespace) -> None:
    """Run scoring together with the consumers that populate the payment, rollup and alert tables."""
    spark = build_session()
    run_consumers(
        open_log(spark, args.payment_log, PAYMENT_LOG_PARTITIONS),
        open_log(spark, args.alert_log, ALERT_LOG_PARTITIONS),
        _registry(spark, args),
        _open_warehouse(args),
        _run(args),
        _thresholds(args),
        open_log(
            spark, args.payment_log, PAYMENT_LOG_PARTITIONS, not args.from_beginning
        ),
    )


def replay(args: Namespace) -> None:
    """Merge quarantined payments that can now be decoded. Stop all consumers first."""
    warehouse = _open_warehouse(args)
    registry = _registry(build_session(), args)()
    count = replay_quarantine(
        warehouse.unstored_payments, registry, warehouse.payments, warehouse.rollup
    )
    print(json.dumps({"recovered": count}))


def retain(args: Namespace) -> None:
    """Move old payment partitions to the audit archive. Stop all consumers first."""
    warehouse = _open_warehouse(args)
    print(
        json.dumps(
            {
                "moved_days": archive_old_partitions(
                    warehouse.payments, warehouse.archives, args.before
                )
            }
        )
    )


def publish(args: Namespace) -> None:
    """Publish a Parquet table of payment inserts to the payment log."""
    spark = build_session()
    log = open_log(spark, args.payment_log, PAYMENT_LOG_PARTITIONS)
    send_payments(
        _read_inserts(spark, args),
        log,
        Load(args.load),
        args.schema_file,
        args.schema_id,
    )


def load(args: Namespace) -> None:
    """Merge a Parquet table of payment inserts directly into the payment and rollup tables."""
    warehouse = _open_warehouse(args)
    inserts_df = conform(_read_inserts(build_session(), args))
    warehouse.payments.merge(inserts_df, Load(args.load))
    warehouse.rollup.merge(as_partials(inserts_df), Load(args.load))


def rescore(args: Namespace) -> None:
    """Rescore the entire payment table and write the alerts to a separate table."""
    table = AlertTable(build_session(), args.table)
    backfill(_open_warehouse(args).payments.read(), table, _thresholds(args))


def compact(args: Namespace) -> None:
    """Compact small files in the warehouse tables. Stop all consumers first."""
    _open_warehouse(args).compact()


def archive(args: Namespace) -> None:
    """Copy payments from the last N minutes to an audit archive."""
    print(
        json.dumps(
            asdict(_open_warehouse(args).archive_recent(_as_of(args), args.minutes))
        )
    )


def throughput(args: Namespace) -> None:
    """Show summary throughput metrics."""
    _write_result(_open_warehouse(args).throughput(_as_of(args)), args)


def merchant_stats(args: Namespace) -> None:
    """Show a merchant's latest hourly totals."""
    _write_result(_open_warehouse(args).merchant_stats(args.id, args.limit), args)


def risk_scores(args: Namespace) -> None:
    """Show a user's latest alerts."""
    _write_result(_open_warehouse(args).risk_scores(args.id, args.limit), args)


def history(args: Namespace) -> None:
    """Show all archived records for a user."""
    _write_result(
        _open_warehouse(args).user_history(args.id, distinct=args.distinct), args
    )


def _write_result(df: DataFrame, args: Namespace) -> None:
    """Write the rows to ``--output``, or print them as JSON lines, one partition at a time."""
    if args.output:
        df.write.parquet(args.output)
        return
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)


def _as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _read_inserts(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(INPUT_TABLES["payments"]).parquet(args.inserts)


def _registry(spark: SparkSession, args: Namespace) -> RegistrySource:
    if not args.registry:
        fields = parse_payment_fields(args.schema_file.read_text(encoding="utf-8"))
        return lambda: {args.schema_id: fields}
    schema = INPUT_TABLES["payload_schemas"]
    return lambda: load_registry(spark.read.schema(schema).parquet(args.registry))


def _run(args: Namespace) -> Run:
    return Run(args.checkpoint, args.until_caught_up, args.interval)


def _thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.amount, args.count, args.devices)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "a name shown by 'list'"},
    "snapshot": {"help": "folder with the input tables"},
    "inserts": {"help": "Parquet table of payments with their insert_seq"},
    "table": {"help": "folder of the alert table to replace"},
    "id": {"help": "1 to 80 letters, digits, underscores or hyphens"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--payment-log": {"required": True, "help": "log of framed Avro payments"},
    "--alert-log": {"required": True, "help": "log of JSON alerts"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the consumers' progress",
    },
    "--load": {
        "required": True,
        "help": "name of this load; a repeat of it changes nothing",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to take as now (ISO 8601, UTC)",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first UTC day to stay",
    },
    "--limit": {"type": int, "help": "number of rows"},
    "--minutes": {"type": int, "help": "how far back to reach, 1 to 1440 (default 60)"},
    "--distinct": {
        "action": "store_true",
        "help": "show copies in several archives once",
    },
    "--from-beginning": {
        "action": "store_true",
        "help": "on first start, score the backlog too",
    },
    "--until-caught-up": {
        "action": "store_true",
        "help": "stop when the log is used up",
    },
    "--interval": {
        "default": "10 seconds",
        "help": "time between batches (default: %(default)s)",
    },
    "--registry": {
        "help": "Parquet table of schema_id and schema_json, for several versions"
    },
    "--schema-file": {
        "type": Path,
        "default": PAYMENT_AVRO_FILE,
        "help": "Avro payment schema",
    },
    "--schema-id": {
        "type": int,
        "default": CURRENT_SCHEMA_ID,
        "help": "id of the schema file",
    },
    "--amount": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.amount,
        "help": "alerting total",
    },
    "--count": {
        "type": int,
        "default": DEFAULT_THRESHOLDS.count,
        "help": "alerting payments",
    },
    "--devices": {
        "type": int,
        "default": DEFAULT_THRESHOLDS.devices,
        "help": "alerting devices",
    },
}

_THRESHOLD_ARGS = ("--amount", "--count", "--devices")
_SCHEMA_ARGS = ("--schema-file", "--schema-id")
_STREAMING_ARGS = ("--checkpoint", "--until-caught-up", "--interval")
_CONSUMER_ARGS = (
    "--payment-log",
    "--alert-log",
    "--warehouse",
    *_STREAMING_ARGS,
    "--registry",
    *_SCHEMA_ARGS,
)
_LOOKUP_ARGS = ("--warehouse", "--output")

# Maps each subcommand to its handler and the arguments it accepts.
COMMANDS = {
    "list": (list_queries,),
    "run": (run_query, "name", "snapshot", "--output", "--as-of", *_THRESHOLD_ARGS),
    "init": (init, "--warehouse"),
    "score": (score, *_CONSUMER_ARGS, "--from-beginning", *_THRESHOLD_ARGS),
    "consume": (consume, *_CONSUMER_ARGS, "--from-beginning", *_THRESHOLD_ARGS),
    "replay": (replay, "--warehouse", "--registry", *_SCHEMA_ARGS),
    "retain": (retain, "--warehouse", "--before"),
    "publish": (publish, "inserts", "--payment-log", "--load", *_SCHEMA_ARGS),
    "load": (load, "inserts", "--warehouse", "--load"),
    "rescore": (rescore, "table", "--warehouse", *_THRESHOLD_ARGS),
    "compact": (compact, "--warehouse"),
    "archive": (archive, "--warehouse", "--minutes", "--as-of"),
    "throughput": (throughput, *_LOOKUP_ARGS, "--as-of"),
    "merchant-stats": (merchant_stats, "id", *_LOOKUP_ARGS, "--limit"),
    "risk-scores": (risk_scores, "id", *_LOOKUP_ARGS, "--limit"),
    "history": (history, "id", *_LOOKUP_ARGS, "--distinct"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On an invalid argument, print an error and exit with status 2."""
    parser = ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        args.function(args)
    except ValueError as error:
        parser.error(str(error))
