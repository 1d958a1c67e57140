"""File stream from landed bronze batches into silver, and live status counts.

The stream reads bronze CSV batch files (every column text, including the
``batch_ts`` landing time) as they arrive.  The stream's state is a table of
the newest row per key together with everything that decides between rows of
one change date: landing time and raw text.  So the result does not depend on
how files are grouped into micro-batches or in which order they come, and a
micro-batch replayed after a failure gives the same table.  Silver is the
state without those columns.

Both tables are rewritten through a staging copy, so a micro-batch costs one
pass over them: let triggers take many files at once
(``availableNow``, or a generous ``max_files_per_trigger``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.operators.dedup import gather, latest_per_key
from riskledger.operators.projection import filter_after_mark
from riskledger.plans import reports as R
from riskledger.plans import silver as S
from riskledger.runtime import NEVER_LOADED
from riskledger.schemas import CLAIM_SOURCE_COLUMNS, POLICY_SOURCE_COLUMNS, SILVER_CLAIMS, SILVER_POLICY
from riskledger.sources.files import NULL_MARK, restore_breaks
from riskledger.sources.tables import replace_table, table_exists

ENTITIES = {
    "claims": (CLAIM_SOURCE_COLUMNS, SILVER_CLAIMS, S.prepare_claims, "claim_id", S.claim_order),
    "policy": (POLICY_SOURCE_COLUMNS, SILVER_POLICY, S.prepare_policies, "policy_id", S.policy_order),
}


def bronze_text_schema(entity: str) -> T.StructType:
    columns = ENTITIES[entity][0] + ["batch_ts"]
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_bronze_stream(spark: SparkSession, bronze_dir: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze batch files as a stream of all-text rows with a typed ``batch_ts``."""
    reader = (
        spark.readStream.schema(bronze_text_schema(entity))
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        # Columns are bound by position: a file whose header has another order or other names fails the stream.
        .option("enforceSchema", False)
        # Landing time is a column inside each file: skip inferring partitions from folder names.
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(bronze_dir)
    text = [restore_breaks(F.col(c)).alias(c) for c in ENTITIES[entity][0]]
    return rows.select(*text, F.col("batch_ts").cast("timestamp").alias("batch_ts"))


def upsert_into_silver(entity: str, silver_path: str, run_date: dt.date, mark: dt.date = NEVER_LOADED):
    """A ``foreachBatch`` function that cleans a micro-batch and upserts it into silver."""
    _, schema, prepare, key, order = ENTITIES[entity]
    state_path = f"{silver_path.rstrip('/')}_newest"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = filter_after_mark(prepare(batch, run_date).where("_has_key"), "modified_date", mark)
        if table_exists(spark, state_path):
            rows = rows.unionByName(spark.read.parquet(state_path))
        newest = replace_table(latest_per_key(gather(rows, key), [key], order()), state_path)
        replace_table(newest.select(*schema.fieldNames()), silver_path)

    return apply


def then(first: Callable, second: Callable) -> Callable:
    """Runs two ``foreachBatch`` functions in order on each micro-batch."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        first(batch, epoch_id)
        second(batch, epoch_id)

    return apply


def refresh_status_counts(silver_path: str, counts_path: str) -> Callable:
    """A ``foreachBatch`` step rewriting claim counts per status from current silver.

    Counting the stored silver table (rather than adding deltas) keeps the
    result exact when a micro-batch is replayed after a failure.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        silver = spark.read.schema(SILVER_CLAIMS).parquet(silver_path)
        replace_table(R.count_by(silver, "claim_status", "claim_count"), counts_path)

    return apply


def run_silver_stream(
    spark: SparkSession,
    bronze_dir: str,
    checkpoint_dir: str,
    silver_path: str,
    entity: str,
    run_date: dt.date,
    max_files_per_trigger: int | None = None,
    extra_step: Callable | None = None,
) -> None:
    """Processes every bronze file not yet in the checkpoint, then stops."""
    step = upsert_into_silver(entity, silver_path, run_date)
    if extra_step is not None:
        step = then(step, extra_step)
    query = (
        read_bronze_stream(spark, bronze_dir, entity, max_files_per_trigger)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
