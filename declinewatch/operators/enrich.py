"""Enrichment of decoded transactions with customer, reason and routing target.

Three left equi-joins against key-unique lookups: one row in, one row out.

* customer by the transaction's ``account_no``; the output ``account_no`` and
  ``card_no`` are the customer's, so an unknown account yields nulls there;
* reason by ``decline_code`` alone, so an unknown account still gets its reason;
* target by the customer's ``account_type`` and the transaction's code.

No join is hinted.  Spark broadcasts a lookup when its size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run time), and
otherwise shuffles both sides on the key; a hot account's partition is then
split by AQE skew-join handling.  The rule lookups are bounded by the rule
table, so they are always broadcast in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from declinewatch.schemas import ENRICHED_FIELDS, RECORD_ID

_CUSTOMER_COLUMNS = ("id", "name", "phone", "email", "account_type", "card_no", "account_no")


def _prefixed(lookup: DataFrame, prefix: str, columns) -> DataFrame:
    return lookup.select(*[F.col(c).alias(prefix + c) for c in columns])


def customers_of(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The customers of a bounded list of ``accounts`` (column ``account_no``)."""
    return customers.join(F.broadcast(accounts.select("account_no").distinct()), "account_no", "left_semi")


def attach_customer(
    tx: DataFrame, customers: DataFrame, hot_accounts: DataFrame | None = None, salt_buckets: int = 1024
) -> DataFrame:
    """Adds ``customer_<field>`` columns from the lookup row with equal account_no.

    ``hot_accounts`` (column ``account_no``, a list of bounded size) names
    accounts that carry a large share of the records.  It is given when the
    customers are too large to broadcast and adaptive skew handling does not run
    (inside streaming micro-batches).  Then only the customers of these accounts are
    broadcast, and their records are spread by ``salt_buckets`` hash values over the
    tasks that join all others.  Customers stored in buckets by account number stay where they are, so a
    micro-batch shuffles nothing but its own records.  A list that already holds the
    customers of these accounts (see :func:`customers_of`) saves each micro-batch a scan
    of all customers.  The result is the same as the plain join.
    """
    cust = _prefixed(customers, "customer_", _CUSTOMER_COLUMNS)
    if hot_accounts is None:
        return tx.join(cust, tx["account_no"] == cust["customer_account_no"], "left")
    found = set(_CUSTOMER_COLUMNS) <= set(hot_accounts.columns)
    hot = hot_accounts if found else customers_of(customers, hot_accounts)
    hot = F.broadcast(hot.select(F.col("account_no").alias("_hot_account"), F.struct(*_CUSTOMER_COLUMNS).alias("_hot")))
    # A null account matches nobody, so its records may go anywhere, as those already matched.
    settled = F.col("_hot_account").isNotNull() | F.col("account_no").isNull()
    # A record's identity spreads as evenly as all of its columns, and leaves those that nobody needs out of the shuffles.
    spread_by = RECORD_ID if set(RECORD_ID) <= set(tx.columns) else tx.columns
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(salt_buckets))
    keyed = (
        tx.join(hot, tx["account_no"] == hot["_hot_account"], "left")
        .select(*[tx[c] for c in tx.columns], "_hot", settled.alias("_settled"))
        .withColumn("_key", F.when(F.col("_settled"), salt).otherwise(F.col("account_no")))
    )
    # The customers are too large to broadcast; without a hint Spark may broadcast the records of each micro-batch.
    cond = (F.col("_key") == F.col("customer_account_no")) & ~F.col("_settled")
    return keyed.join(cust.hint("merge"), cond, "left").select(
        *tx.columns, *[F.coalesce(f"customer_{c}", F.col(f"_hot.{c}")).alias(f"customer_{c}") for c in _CUSTOMER_COLUMNS]
    )


def attach_reason(tx: DataFrame, reasons: DataFrame) -> DataFrame:
    """Adds ``decline_reason`` for the transaction's code (null when unknown)."""
    r = reasons.select(F.col("decline_code").alias("_reason_code"), "decline_reason")
    return tx.join(r, tx["decline_code"] == r["_reason_code"], "left").drop("_reason_code")


def attach_target(tx: DataFrame, routes: DataFrame, account_type_col: str) -> DataFrame:
    """Adds ``target`` for (account type, decline code); null when either is null or unmatched."""
    r = routes.select(
        F.col("account_type").alias("_route_type"), F.col("decline_code").alias("_route_code"), "target"
    )
    cond = (tx[account_type_col] == r["_route_type"]) & (tx["decline_code"] == r["_route_code"])
    return tx.join(r, cond, "left").drop("_route_type", "_route_code")


def enrich(
    tx: DataFrame,
    customers: DataFrame,
    reasons: DataFrame,
    routes: DataFrame,
    keep=(),
    hot_accounts: DataFrame | None = None,
) -> DataFrame:
    """The 14 enriched fields, plus the ``keep`` columns of ``tx`` first.

    ``tx`` holds decoded transactions; the lookups are those of
    :mod:`declinewatch.operators.lookups`.  Values pass unchanged: no trimming
    or case folding, no status filter.  ``hot_accounts`` spreads the customer
    join (see :func:`attach_customer`).
    """
    joined = attach_customer(tx, customers, hot_accounts)
    joined = attach_reason(joined, reasons)
    joined = attach_target(joined, routes, "customer_account_type")
    out = {
        "id": F.col("customer_id"),
        "name": F.col("customer_name"),
        "account_type": F.col("customer_account_type"),
        "account_no": F.col("customer_account_no"),
        "card_no": F.col("customer_card_no"),
        "email": F.col("customer_email"),
        "phone": F.col("customer_phone"),
        "amount": tx["amount"],
        "merchant_id": tx["merchant_id"],
        "status": tx["status"],
        "decline_code": tx["decline_code"],
        "decline_reason": F.col("decline_reason"),
        "time": tx["time"],
        "target": F.col("target"),
    }
    return joined.select(*[tx[c] for c in keep], *[out[c].alias(c) for c in ENRICHED_FIELDS])
