"""Every batch query against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from compare import compare
from declinewatch.plans import batch
from declinewatch.plans.duckdb_sql import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_small_tables(spark, small, name):
    problems = compare(getattr(batch, name)(spark, small), small, BY_QUERY[name])
    assert not problems, problems


@pytest.mark.parametrize(
    "name",
    ["decode_transactions", "quarantine_bad_messages", "enrich_transactions", "amount_by_account_type", "amount_by_decline_reason", "load_customer_lookup", "load_rule_routes", "route_by_target", "card_decline_bursts", "decline_spike_alerts", "rule_change_impact",
     "merchant_card_testing", "accounts_sharing_cards", "declines_recovered", "drop_producer_retries", "replay_by_arrival_gap"],
)
def test_odd_tables(spark, odd, name):
    problems = compare(getattr(batch, name)(spark, odd), odd, BY_QUERY[name])
    assert not problems, problems


def test_flagship_on_medium_tables(spark, medium):
    problems = compare(batch.amount_by_account_type(spark, medium), medium, BY_QUERY["amount_by_account_type"])
    assert not problems, problems


def test_one_enriched_row_per_record(spark, odd):
    records = batch.decode_transactions(spark, odd)
    assert batch.enrich_transactions(spark, odd).count() == records.count()
    assert records.select("topic", "partition", "offset").distinct().count() == records.count()


def test_routed_volume_adds_up(spark, small):
    vol = batch.routed_volume_by_target(spark, small).collect()
    assert sum(r["rows"] for r in vol) == batch.decode_transactions(spark, small).count()


def test_encoded_messages_round_trip(spark, small):
    import json

    msgs = batch.encode_enriched_messages(spark, small).collect()
    kafka_rows = batch.route_by_target(spark, small).where("destination = 'kafka'").collect()
    assert len(msgs) == len(kafka_rows)
    decoded = sorted((json.dumps(json.loads(m["value"]), sort_keys=True) for m in msgs))
    want = sorted(
        json.dumps({k: v for k, v in r.asDict().items() if k != "destination"}, sort_keys=True) for r in kafka_rows
    )
    assert decoded == want
    for m in msgs:
        v = json.loads(m["value"])
        assert m["key"] == (None if v["account_no"] is None else str(v["account_no"]))


def test_total_message_keys_are_unique_per_window_and_group(spark, small):
    import json

    msgs = batch.encode_total_messages(spark, small).collect()
    keys = [m["key"] for m in msgs]
    assert len(keys) == len(set(keys))
    for m in msgs:
        v = json.loads(m["value"])
        assert set(v) == {"start_time", "end_time", "account_type", "amount"}


def test_hot_account_ranking_does_not_depend_on_buckets(spark, small):
    from declinewatch.operators import monitoring
    from declinewatch.plans.inputs import DeclineInputs

    decoded = DeclineInputs(spark, small).decoded(with_arrival=True)
    one = sorted(tuple(r) for r in monitoring.hot_accounts(decoded, 3, buckets=1).collect())
    many = sorted(tuple(r) for r in monitoring.hot_accounts(decoded, 3, buckets=97).collect())
    assert one == many and len(one) > 0


def test_routing_twice_to_the_same_outputs_adds_no_rows(spark, small, tmp_path):
    from declinewatch.streaming.core import RouteTargets

    targets = RouteTargets.folders(str(tmp_path))
    first = batch.route_by_target(spark, small, targets).count()
    assert batch.route_by_target(spark, small, targets).count() == first == batch.decode_transactions(spark, small).count()
    for name in ("kafka", "mysql", "console", "unrouted"):
        held = getattr(targets, name).read(spark)
        assert held.where("target is distinct from " + ("null" if name == "unrouted" else f"'{name}'")).count() == 0


def test_lag_quantiles_are_within_their_rank_bounds(spark, small):
    from declinewatch.operators import monitoring
    from declinewatch.plans.inputs import DeclineInputs

    lags: dict = {}
    for minute, lag in monitoring._lag_by_minute(DeclineInputs(spark, small).decoded(with_arrival=True)).collect():
        if lag is not None:
            lags.setdefault(minute, []).append(lag)
    got = batch.arrival_lag_quantiles(spark, small).collect()
    assert {r.arrival_minute: r.lags for r in got} == {m: len(v) for m, v in lags.items()}
    for r in got:
        own = lags[r.arrival_minute]
        for q, value in ((0.5, r.median_lag), (0.99, r.p99_lag)):
            assert sum(x < value for x in own) <= (q + 0.001) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.001) * len(own)


def test_bursts_cut_only_beyond_the_gap(spark):
    from declinewatch.operators.alerts import decline_bursts

    # Declines made up for the test: exactly ten minutes apart, then one microsecond more.
    at = ["00:09:59", "00:19:59", "00:29:59", "00:39:59.000001", "00:39:59.000001", "00:40:00"]
    rows = [(1, f"2024-01-01 {t}", None, None, " Declined") for t in at] + [(2, "2024-01-01 00:00:00", 2.0, 5, "approved")]
    decoded = spark.createDataFrame(rows, "card_no long, time string, amount double, merchant_id int, status string")
    got = sorted((str(r.first_time), r.declines, r.amount, r.merchants) for r in decline_bursts(decoded, 10, 3).collect())
    assert got == [("2024-01-01 00:09:59", 3, None, 0), ("2024-01-01 00:39:59.000001", 3, None, 0)]
