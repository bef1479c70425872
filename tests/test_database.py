"""Lookups read through JDBC equal those built from the tables."""

from __future__ import annotations

import pytest

from declinewatch.operators import lookups
from declinewatch.plans import database
from declinewatch.schemas import CUSTOMER, RULE
from declinewatch.sinks import jdbc
from helpers import customer_rows, rule_rows


def test_database_lookups_equal_table_lookups(spark, monkeypatch):
    customers = spark.createDataFrame(customer_rows(), CUSTOMER)
    rules = spark.createDataFrame(rule_rows(), RULE)
    reads = []

    def read_table(spark_, conn, table, partition_column=None, num_partitions=8):
        reads.append((table, partition_column))
        return customers if table == "customers" else rules

    monkeypatch.setattr(jdbc, "read_table", read_table)
    # Made-up connection for the test; nothing is contacted.
    conn = jdbc.Connection("jdbc:mysql://db/x")
    got = database.customer_lookup_from_database(spark, conn, "customers").collect()
    assert sorted(got) == sorted(lookups.customer_lookup(customers).collect())
    routes = database.rule_routes_from_database(spark, conn, "rules").collect()
    assert sorted(routes) == sorted(lookups.rule_routes(rules).collect())
    assert reads == [("customers", "id"), ("rules", None)]


@pytest.mark.parametrize("ids", [[*range(100), *range(10**9, 10**9 + 300)], [7] * 50, [None, None, 4], [], [None]])
def test_ranges_hold_every_row_once_and_evenly(spark, ids):
    """The statements that the database would run, on clustered, equal, missing and no ids."""
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    rows.createOrReplaceTempView("clustered")
    bounds = [r.lo for r in spark.sql(jdbc.bounds_query("clustered", "id", 8)).collect()]
    sizes = [rows.where(c).count() for c in jdbc.range_conditions("id", bounds)]
    assert sum(sizes) == len(ids)
    if len(set(ids)) > 100:
        assert len(sizes) == 8 and max(sizes) <= 2 * len(ids) / 8
