"""Job arguments are checked before anything starts."""

from __future__ import annotations

import pytest

from declinewatch import cli

# Made-up broker, folders and topics for the tests; nothing is contacted.
BASE = [
    "monitor", "--bootstrap-servers", "broker:9092", "--customers", "crm.customers", "--rules", "ops.rules",
    "--root", "/shared/declines", "--enriched-topic", "declines-enriched", "--check",
]


def test_valid_arguments_pass_the_check():
    assert cli.main(BASE) == 0


def test_totals_topics_are_separate_from_the_enriched_topic():
    args = cli._parser().parse_args(BASE + ["--account-type-topic", "totals-type", "--reason-topic", "totals-reason"])
    config = cli.monitor_config(args)
    topics = {config.routes.kafka.topic.topic, config.account_type_totals.topic.topic, config.reason_totals.topic.topic}
    assert len(topics) == 3


@pytest.mark.parametrize(
    "extra",
    [["--trigger", "soon"], ["--window", "0 seconds"], ["--lookups-from-database"], ["--jdbc-url", "mysql://db"]],
)
def test_bad_arguments_fail_before_start(extra):
    with pytest.raises(ValueError):
        cli.main(BASE + extra)


def test_backfill_check():
    assert cli.main(["backfill", "--tables", "/data/in", "--output", "/data/out", "--check"]) == 0


def test_totals_can_be_merged_into_the_database():
    # Made-up database address and user for the test; nothing is contacted.
    db = ["--jdbc-url", "jdbc:mysql://db:3306/declines", "--jdbc-user", "monitor", "--totals-to-database"]
    config = cli.monitor_config(cli._parser().parse_args(BASE + db))
    assert config.account_type_totals.table == "amount_by_account_type"
    assert config.reason_totals.keys == ("start_time", "decline_reason")
    assert config.account_type_totals.dialect == "mysql"
    with pytest.raises(ValueError):
        cli.main(BASE + ["--totals-to-database"])


def test_totals_topics_must_differ():
    same = ["--account-type-topic", "declines-enriched"]
    with pytest.raises(ValueError):
        cli.main(BASE + same)
    with pytest.raises(ValueError):
        cli.main(BASE + ["--account-type-topic", "totals", "--reason-topic", "totals"])
