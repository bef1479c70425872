"""Batch backfill: the stream's decoding, enrichment, routing and totals over recorded records.

The outputs are the same as the main streaming job's and are written as
tables; a rerun overwrites them.  The enriched rows are written first and the
other outputs read that table, so the records are decoded and enriched once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from declinewatch import session
from declinewatch.operators import routing, totals
from declinewatch.plans.inputs import DeclineInputs
from declinewatch.plans.outputs import count_rows, read_output
from declinewatch.schemas import DESTINATIONS, ENRICHED_FIELDS, RECORD_ID


def run_backfill(inputs: DeclineInputs, output: str) -> DataFrame:
    """Write every output of the job under ``output``; returns the row count of each.

    Routed rows are written in one pass over the enriched table, one folder
    per destination (``routed/destination=<name>``); totals and quarantine
    read the same table.
    """
    spark = inputs.spark
    enriched_path = os.path.join(output, "enriched")
    routed_path = os.path.join(output, "routed")
    enriched_df = inputs.enriched(keep=(*RECORD_ID, "decode_cause", "value"), with_value=True)
    enriched_df.write.mode("overwrite").parquet(enriched_path)
    table = read_output(spark, enriched_path, enriched_df.schema)

    routed_df = routing.with_destination(table.select(*ENRICHED_FIELDS))
    routed_df.write.mode("overwrite").partitionBy("destination").parquet(routed_path)
    outputs = {
        "account_type_totals": totals.amount_by_account_type(table),
        "reason_totals": totals.amount_by_decline_reason(table),
        "quarantine": table.where(F.col("decode_cause").isNotNull()).select(
            *RECORD_ID, "value", F.col("decode_cause").alias("cause")
        ),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(output, name))

    routed = read_output(spark, routed_path, routed_df.schema)
    counted = {"enriched": read_output(spark, enriched_path, enriched_df.schema)}
    counted.update({d: routed.where(F.col("destination") == F.lit(d)) for d in DESTINATIONS})
    counted.update({name: read_output(spark, os.path.join(output, name), df.schema) for name, df in outputs.items()})
    return count_rows(counted)


def decline_backfill_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Backfill the folder's recorded records into tables under ``output``.

    Without ``output`` the tables go to ``backfill`` under the session's shared
    checkpoint root, so a rerun in the same session replaces them.
    """
    inputs = DeclineInputs(spark, folder)
    if output is None:
        root = session.shared_root(inputs.spark)
        output = os.path.join(root[len("file:"):] if root.startswith("file:") else root, "backfill")
    return run_backfill(inputs, output)
