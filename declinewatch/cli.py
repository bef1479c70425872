"""Command line of the jobs: ``python -m declinewatch.cli monitor|backfill ...``.

Every argument is checked before any output starts; ``--check`` stops there.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from declinewatch.sinks import jdbc
from declinewatch.sinks.merged_table import MergedTable
from declinewatch.sinks.targets import FolderTarget, JdbcTarget, KafkaTopicTarget, Target
from declinewatch.sources.kafka import KafkaTopic
from declinewatch.sources.tables import is_path


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="declinewatch", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    m = sub.add_parser("monitor", help="the streaming job against a broker topic")
    m.add_argument("--bootstrap-servers", required=True)
    m.add_argument("--topic", default="card-declines")
    m.add_argument("--customers", required=True, help="catalog table, Parquet path or database table")
    m.add_argument("--rules", required=True, help="catalog table, Parquet path or database table")
    m.add_argument("--root", required=True, help="shared folder for checkpoints and tables")
    m.add_argument("--enriched-topic", help="topic of the rows routed to kafka; required unless --dev")
    m.add_argument("--account-type-topic", help="topic of the account-type totals")
    m.add_argument("--reason-topic", help="topic of the reason totals")
    m.add_argument("--jdbc-url", help="database of the rows routed to mysql")
    m.add_argument("--jdbc-user")
    m.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    m.add_argument("--jdbc-table", default="declined_transactions")
    m.add_argument(
        "--totals-to-database",
        action="store_true",
        help="merge both window-total tables into the database instead of topics or folders",
    )
    m.add_argument(
        "--lookups-from-database",
        action="store_true",
        help="--customers and --rules name tables of the database at --jdbc-url",
    )
    m.add_argument(
        "--dev",
        action="store_true",
        help="development mode: print every enriched row and changed total, and keep all outputs in folders under --root",
    )
    m.add_argument(
        "--complete-unmatched",
        action="store_true",
        help="instead of streaming, complete and deliver the declines whose customer was entered since, and stop",
    )
    m.add_argument("--refresh-lookups", default="10 minutes", help="how often customers and rules are read anew")
    m.add_argument("--trigger", default="2 seconds")
    m.add_argument("--window", default="2 seconds")
    m.add_argument("--min-partitions", type=int, help="read tasks per micro-batch (default: the cluster's cores)")
    m.add_argument("--max-offsets-per-trigger", type=int, help="most records per micro-batch")
    m.add_argument("--check", action="store_true", help="validate the arguments and stop")

    b = sub.add_parser("backfill", help="the same job over recorded records, written as tables")
    b.add_argument("--tables", required=True, help="folder holding the three input tables")
    b.add_argument("--output", required=True)
    b.add_argument("--check", action="store_true", help="validate the arguments and stop")
    return p


# How long enriched rows stay where the job's outputs read them; the history keeps them for good.
KEEP_ENRICHED = 7 * 86400.0


def lookup_inputs(spark, args: argparse.Namespace):
    """The customers and rules that the arguments name, in the catalog, in files or in the database, as they are now."""
    from declinewatch.plans import database
    from declinewatch.plans.inputs import DeclineInputs

    if not args.lookups_from_database:
        for table in (args.customers, args.rules):
            if not is_path(table):
                spark.catalog.refreshTable(table)  # a session remembers a table's files
        return DeclineInputs(spark, customers=args.customers, rules=args.rules)
    password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
    connection = jdbc.Connection(args.jdbc_url, args.jdbc_user, password)
    return DeclineInputs(
        spark,
        customers=database.read_customers(spark, connection, args.customers),
        rules=database.read_rules(spark, connection, args.rules),
    )


def monitor_config(args: argparse.Namespace):
    """The validated :class:`~declinewatch.streaming.monitor.MonitorConfig` of the arguments."""
    from declinewatch.streaming import core, monitor

    servers = args.bootstrap_servers

    connection = None
    if args.jdbc_url:
        password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
        connection = jdbc.Connection(args.jdbc_url, args.jdbc_user, password)
        mysql: Target = JdbcTarget(connection, args.jdbc_table)
    else:
        mysql = FolderTarget(os.path.join(args.root, "routed", "mysql"))
    if args.lookups_from_database and connection is None:
        raise ValueError("--lookups-from-database needs --jdbc-url")
    if args.dev:
        config = monitor.development_config(args.root, trigger=args.trigger, window=args.window, deduplicate=False)
        config.validate()
        return config
    if not args.enriched_topic:
        raise ValueError("--enriched-topic is required unless --dev is given")
    if args.totals_to_database and connection is None:
        raise ValueError("--totals-to-database needs --jdbc-url")

    def totals_target(topic: str | None, name: str, group: str) -> Target:
        if args.totals_to_database:
            dialect = "mysql" if args.jdbc_url.startswith("jdbc:mysql:") else "merge"
            return monitor.JdbcUpsertTarget(connection, name, ("start_time", group), dialect)
        if topic:
            return KafkaTopicTarget(KafkaTopic(servers, topic))
        return MergedTable(os.path.join(args.root, "totals", group), ["start_time", group])

    config = monitor.MonitorConfig(
        checkpoint_root=os.path.join(args.root, "checkpoints"),
        enriched_path=os.path.join(args.root, "enriched"),
        routes=core.RouteTargets(
            kafka=KafkaTopicTarget(KafkaTopic(servers, args.enriched_topic)),
            mysql=mysql,
            console=core.RouteTargets.folders(os.path.join(args.root, "routed")).console,
            unrouted=FolderTarget(os.path.join(args.root, "routed", "unrouted")),
        ),
        account_type_totals=totals_target(args.account_type_topic, "amount_by_account_type", "account_type"),
        reason_totals=totals_target(args.reason_topic, "amount_by_decline_reason", "decline_reason"),
        quarantine=FolderTarget(os.path.join(args.root, "quarantine")),
        trigger=args.trigger,
        window=args.window,
        deduplicate=False,
        history=MergedTable(os.path.join(args.root, "history")),
        keep_enriched=KEEP_ENRICHED,
    )
    config.validate()
    monitor.interval_seconds(args.refresh_lookups)
    KafkaTopic(servers, args.topic).validate()
    return config


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.job == "monitor":
        config = monitor_config(args)
        if args.check:
            return 0
        from pyspark.sql import SparkSession

        from declinewatch.sources.kafka import read_kafka_stream
        from declinewatch.streaming import monitor
        from declinewatch.streaming.refresh import RefreshedLookups

        spark = SparkSession.builder.appName("declinewatch-monitor").getOrCreate()
        if args.complete_unmatched:
            from declinewatch.streaming.completion import Completions
            from declinewatch.streaming.core import snapshot_lookups

            now = snapshot_lookups(lookup_inputs(spark, args), os.path.join(args.root, "completions", "lookups"))
            Completions(os.path.join(args.root, "completions"), config).run(spark, now)
            return 0
        lookups = RefreshedLookups(
            lambda: lookup_inputs(spark, args),
            os.path.join(args.root, "lookups"),
            every=monitor.interval_seconds(args.refresh_lookups),
        )
        from declinewatch.session import parallelism

        stream = read_kafka_stream(
            spark,
            KafkaTopic(args.bootstrap_servers, args.topic),
            min_partitions=args.min_partitions or parallelism(spark),
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
        monitor.start_monitor(spark, stream, lookups, config)
        spark.streams.awaitAnyTermination()
        return 0
    if not args.tables or not args.output:
        raise ValueError("backfill needs --tables and --output")
    if args.check:
        return 0
    from pyspark.sql import SparkSession

    from declinewatch.plans.backfill import decline_backfill_batch

    spark = SparkSession.builder.appName("declinewatch-backfill").getOrCreate()
    decline_backfill_batch(spark, args.tables, args.output).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
