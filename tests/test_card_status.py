"""Status of cards: late approvals, ties, and any split into micro-batches."""

from __future__ import annotations

import random

import pytest

from compare import compare
from declinewatch.operators.card_status import card_moments, card_status, combine_moments
from declinewatch.plans.duckdb_sql import CARD_DECLINE_STATUS_SQL
from declinewatch.streaming import jobs

REASONS = "decline_code int, decline_reason string"


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_streamed_status_equals_statement(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = jobs.card_decline_status(spark, folder)
    assert got.count() > 0 and not compare(got, folder, CARD_DECLINE_STATUS_SQL)
