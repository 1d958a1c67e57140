"""The warehouse on storage: table layout, full refresh, rebuilds, daily loads.

Layout under one root folder::

    bronze/<entity>/...          landed copies and batches
    silver/<silver table>/       Parquet
    gold/<gold table>/           Parquet
    control/load_marks/          the load-mark control table
    control/validation_log/      append-only failure records

Policies and claims, in silver and gold, are stored in buckets by key
(:mod:`riskledger.sources.buckets`): a load rewrites only the buckets in
which something changed, and closed versions never.  Other tables are
replaced as a whole.  Marks advance only after the tables they guard are
written.  Each silver table names the landed runs it has taken in, and each
versioned gold table the silver loads, so a run loads whatever earlier ones
left behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.cleanse import parse_date
from riskledger.operators.dedup import union_batches
from riskledger.operators.merge import upsert_latest
from riskledger.plans import gold as G
from riskledger.plans import quality as Q
from riskledger.plans import silver as S
from riskledger.runtime import utc_date, utc_midnight
from riskledger.schemas import GOLD_SCHEMAS, LOAD_MARKS, SILVER_SCHEMAS
from riskledger.sources import marks as M
from riskledger.sources.buckets import TAKEN, finish_interrupted, merge_buckets, taken_batches
from riskledger.sources.raw import LandedRun, RawSources
from riskledger.sources.tables import (
    create_empty_table,
    create_marker,
    finish_replacement,
    path_exists,
    replace_table,
    stage_replacement,
    stored,
    table_exists,
    table_writer,
)

SILVER_TABLES = list(SILVER_SCHEMAS)
GOLD_TABLES = list(GOLD_SCHEMAS)


class Warehouse:
    """Paths, typed reads and writes of the tables under one root folder.

    ``buckets`` is the number of buckets of tables that are created; existing
    ones keep theirs.  On a large warehouse choose it so that a bucket holds
    a few gigabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, table: str) -> str:
        layer = "silver" if table in SILVER_SCHEMAS else "gold" if table in GOLD_SCHEMAS else "control"
        return f"{self.root}/{layer}/{table}"

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    @property
    def marks_path(self) -> str:
        return f"{self.root}/control/load_marks"

    @property
    def log_path(self) -> str:
        return f"{self.root}/control/validation_log"

    def schema(self, table: str):
        return SILVER_SCHEMAS.get(table) or GOLD_SCHEMAS[table]

    def read(self, table: str) -> DataFrame:
        """A stored table under its declared schema; an absent table reads as empty."""
        schema = self.schema(table)
        finish_interrupted(self.spark, self.path(table))
        if not table_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def replace(self, table: str, df: DataFrame, batches: Iterable[str] = ()) -> DataFrame:
        """Replaces a whole table, which then has taken in ``batches``."""
        return replace_table(df.select(*self.schema(table).fieldNames()), self.path(table), [f"{TAKEN}/{b}" for b in batches])

    def merge(
        self, table: str, key: str, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], batches: Iterable[str] = ()
    ) -> None:
        """Replaces the buckets of the keys in ``changes`` by what ``merge`` makes of their current rows."""
        merge_buckets(self.path(table), self.schema(table), [key], changes, merge, self.buckets, batches)

    def taken(self, table: str) -> set[str]:
        """The batches that a table has taken in."""
        return taken_batches(self.spark, self.path(table))

    def create_empty(self, tables) -> None:
        for t in tables:
            create_empty_table(self.spark, self.path(t), self.schema(t))

    def marks(self) -> DataFrame:
        if not table_exists(self.spark, self.marks_path):
            return self.spark.createDataFrame([], LOAD_MARKS)
        return self.spark.read.schema(LOAD_MARKS).parquet(self.marks_path)

    def save_marks(self, marks: DataFrame) -> DataFrame:
        return replace_table(marks, self.marks_path)

    def row_counts(self, tables) -> DataFrame:
        """``(table_name, row_count)`` of stored tables."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        return union_batches(*parts)


def stamped_counts(wh: Warehouse, tables, run_date: dt.date) -> DataFrame:
    """``(table_name, row_count, stamped_rows)``: all rows, and those that carry the load date ``run_date``."""
    parts = []
    for t in tables:
        stamp = "silver_load_date" if t in SILVER_SCHEMAS else "gold_load_date"
        counts = wh.read(t).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(stamp) == F.lit(run_date)).alias("stamped_rows"))
        parts.append(counts.select(F.lit(t).alias("table_name"), "row_count", "stamped_rows"))
    return union_batches(*parts)


def load_silver(wh: Warehouse, raw: RawSources, passing: set[str], run_date: dt.date) -> dict[str, dt.date]:
    """Loads the silver tables of passing bronze entities; returns each new mark.

    Customers, policies and claims load every landed row they have not taken
    in yet and that changed after their mark.
    """
    marks = wh.marks()
    newest: dict[str, dt.date] = {}
    if "coverage" in passing:
        wh.replace("silver_coverage", S.silver_coverage(raw.coverages(), run_date))
    if "agent" in passing:
        wh.replace("silver_agent", S.silver_agent(raw.agents(), run_date))
    if "customer" in passing:
        mark, taken = M.mark_date(marks, "silver_customer"), wh.taken("silver_customer")
        docs, batches = raw.not_taken("customer_docs", taken)
        # Each load stamps every customer, so this table is replaced as a whole.
        loaded = wh.replace("silver_customer", S.silver_customer(docs, run_date, mark, wh.read("silver_customer")), taken.union(batches))
        newest["silver_customer"] = loaded.agg(F.max("modified_date")).first()[0] or mark
    for entity, table, key, build, source in [
        ("policy", "silver_policy", "policy_id", S.silver_policy, "policies"),
        ("claims", "silver_claims", "claim_id", S.silver_claims, "claims"),
    ]:
        if entity not in passing:
            continue
        mark = M.mark_date(marks, table)
        rows, batches = raw.not_taken(source, wh.taken(table))
        changes = build(rows, run_date, mark)
        if wh.read(table).isEmpty():
            # The changes hold one row per key: a first load has nothing to compare them with.
            wh.merge(table, key, changes, lambda held: changes, batches)
            changes = wh.read(table)
        else:
            changes = stored(changes, f"{table}-changes")
            wh.merge(table, key, changes, lambda held: upsert_latest(held, changes, [key], "modified_date"), batches)
        newest[table] = changes.agg(F.max("modified_date")).first()[0] or mark
    return newest


def _silver_changes(wh: Warehouse, silver: str, gold: str) -> tuple[DataFrame, list[str]]:
    """Silver rows stamped on or after the newest load that the gold table has taken in, and that table's next load.

    The newest load counts again, as it may have been repeated since;
    merging unchanged rows changes nothing.
    """
    taken, rows = wh.taken(gold), wh.read(silver)
    if taken:
        rows = rows.where(F.col("silver_load_date") >= F.lit(dt.date.fromisoformat(max(taken))))
    newest = rows.agg(F.max("silver_load_date")).first()[0]
    return rows, [newest.isoformat()] if newest else []


def load_gold(wh: Warehouse, passing: set[str], run_date: dt.date) -> None:
    """Merges the passing silver tables into gold (fact claims needs silver policy too)."""
    if "silver_coverage" in passing:
        wh.replace("dim_coverage", G.dim_coverage(wh.read("silver_coverage"), run_date))
    if "silver_agent" in passing:
        wh.replace("dim_agent", G.dim_agent(wh.read("silver_agent"), run_date))
    if "silver_customer" in passing:
        wh.replace("dim_customer", G.dim_customer(wh.read("dim_customer"), wh.read("silver_customer"), run_date))
    if "silver_policy" in passing:
        policies, loads = _silver_changes(wh, "silver_policy", "dim_policy")
        wh.merge("dim_policy", "policy_id", policies, lambda held: G.dim_policy(held, policies, run_date), loads)
    if {"silver_claims", "silver_policy"} <= passing:
        claims, loads = _silver_changes(wh, "silver_claims", "fact_claims")
        every_policy = wh.read("silver_policy")
        wh.merge("fact_claims", "claim_id", claims, lambda held: G.fact_claims(held, claims, every_policy, run_date), loads)


def _start_marks(wh: Warehouse) -> None:
    """A new warehouse starts with every mark at never-loaded."""
    if not table_exists(wh.spark, wh.marks_path):
        wh.save_marks(M.set_marks(M.empty_marks(wh.spark), {}, seed=M.MARKED_TABLES))


def land_sources(wh: Warehouse, raw: RawSources, run_date: dt.date, undated: bool = False) -> LandedRun:
    """Copies what is new in the sources into this run's bronze folder, then moves the source marks.

    Coverages, agents and customer documents are copied whole; of policies and
    claims, the rows that arrived before ``run_date`` and changed after the
    source mark (and, with ``undated``, those without a change date).
    A run that was interrupted lands again; one that has landed keeps its
    rows, as the marks have moved past them.
    """
    _start_marks(wh)
    marks = wh.marks()
    landed = LandedRun(wh.spark, f"{wh.root}/bronze", f"run_date={run_date.isoformat()}")
    if not path_exists(wh.spark, landed.complete):
        for name in ("coverages", "agents", "customer_docs"):
            table_writer(getattr(raw, name)()).mode("overwrite").parquet(f"{landed.folder}/{name}.parquet")
        for name, mark_name in [("policies", "policy"), ("claims", "claims")]:
            changed = parse_date("modified_date")
            keep = changed > F.lit(M.mark_date(marks, mark_name))
            arrived = getattr(raw, name)().where(F.col("batch_ts") < utc_midnight(F.lit(run_date)))
            landing = arrived.where(keep | changed.isNull() if undated else keep)
            table_writer(landing).mode("overwrite").parquet(f"{landed.folder}/{name}.parquet")
        create_marker(wh.spark, landed.complete)
    newest = union_batches(
        M.newest_change(landed.customer_docs().select(parse_date("meta.modifiedDate").alias("modified_date")), "customer"),
        M.newest_change(landed.policies().select(parse_date("modified_date").alias("modified_date")), "policy"),
        M.newest_change(landed.claims().select(parse_date("modified_date").alias("modified_date")), "claims"),
    )
    wh.save_marks(M.advance_marks(marks, newest))
    return landed


def refresh_warehouse(wh: Warehouse, raw, run_date: dt.date, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """One run: validate bronze, load silver, validate silver, load gold, report row counts.

    A failing entity is logged and skipped, together with the tables built
    from it; marks advance only for tables that loaded.  ``raw`` holds the
    rows to load: those of :func:`land_sources`, or complete sources.
    """
    _start_marks(wh)
    bronze = {
        "coverage": raw.coverages(), "agent": raw.agents(), "customer": raw.customer_docs(),
        "policy": raw.policies(), "claims": raw.claims(),
    }
    bronze_check = Q.validate_bronze(bronze).cache()
    passing = {r["table_name"] for r in bronze_check.collect() if r["check_status"] == "PASS"}
    newest = load_silver(wh, raw, passing, run_date)
    silver_check = Q.validate_silver({t: wh.read(t) for t in SILVER_TABLES}).cache()
    silver_passing = {r["table_name"] for r in silver_check.collect() if r["check_status"] == "PASS"}
    silver_passing &= {f"silver_{entity}" for entity in passing}
    Q.append_to_log(wh.spark, Q.validation_failures(bronze_check, silver_check, run_id, run_ts), wh.log_path)
    bronze_check.unpersist()
    silver_check.unpersist()
    load_gold(wh, silver_passing, run_date)
    if newest:
        updates = wh.spark.createDataFrame(list(newest.items()), "table_name string, newest_date date")
        wh.save_marks(M.advance_marks(wh.marks(), updates))
    return wh.row_counts(SILVER_TABLES + GOLD_TABLES)


def rebuild_silver_layer(wh: Warehouse, raw, run_date: dt.date) -> DataFrame:
    """Empties silver, rewinds the silver marks and reloads every silver table."""
    wh.create_empty(SILVER_TABLES)
    wh.save_marks(M.reset_marks(wh.marks() if table_exists(wh.spark, wh.marks_path) else raw.load_marks()))
    everything = {"coverage", "agent", "customer", "policy", "claims"}
    newest = load_silver(wh, raw, everything, run_date)
    if newest:
        updates = wh.spark.createDataFrame(list(newest.items()), "table_name string, newest_date date")
        wh.save_marks(M.advance_marks(wh.marks(), updates))
    return wh.row_counts(SILVER_TABLES)


def rebuild_gold_layer(wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Empties gold and reloads all five gold tables from silver in one run."""
    wh.create_empty(GOLD_TABLES)
    load_gold(wh, set(SILVER_TABLES), run_date)
    return wh.row_counts(GOLD_TABLES)


class DailyLoad:
    """The production schedule: one incremental load per landing day.

    For landing day ``d``: the day's policy and claim batches are cleaned,
    filtered by the strict silver marks and upserted into silver (stamped
    ``d``); the marks move to the newest change loaded; then silver policy
    and claims are merged into ``dim_policy`` and ``fact_claims`` with run
    date ``d``.  All four tables are computed and staged before any of them is
    replaced, so a day that fails leaves tables and marks as they were; the
    marks move last, so a day stopped in between can simply run again.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def run_day(self, day: dt.date, policies: DataFrame, claims: DataFrame) -> None:
        wh = self.wh
        _start_marks(wh)
        marks = wh.marks()
        newest, staged, silver = {}, {}, {}

        def stage(table: str, df: DataFrame) -> DataFrame:
            staged[table], rows = stage_replacement(df.select(*wh.schema(table).fieldNames()), wh.path(table))
            return rows

        # Bounds on the landing time itself let the scan skip other days' files.
        landed_today = (F.col("batch_ts") >= utc_midnight(F.lit(day))) & (
            F.col("batch_ts") < utc_midnight(F.lit(day + dt.timedelta(days=1)))
        )
        for table, build, batch in [
            ("silver_policy", S.silver_policy, policies),
            ("silver_claims", S.silver_claims, claims),
        ]:
            mark = M.mark_date(marks, table)
            todays = batch.where(landed_today)
            silver[table] = stage(table, build(todays, day, mark, wh.read(table)))
            # The mark moves to the newest change landed today, loaded or not.
            top = todays.agg(F.max(parse_date("modified_date"))).first()[0]
            if top is not None and top > mark:
                newest[table] = top
        policies, claims = silver["silver_policy"], silver["silver_claims"]
        stage("dim_policy", G.dim_policy(wh.read("dim_policy"), policies, day))
        stage("fact_claims", G.fact_claims(wh.read("fact_claims"), claims, policies, day))
        for table, tag in staged.items():
            finish_replacement(wh.spark, wh.path(table), tag)
        if newest:
            updates = wh.spark.createDataFrame(list(newest.items()), "table_name string, newest_date date")
            wh.save_marks(M.advance_marks(marks, updates))

    def landing_days(self, batches: DataFrame) -> list[dt.date]:
        """The distinct landing days of a batch table (one row per day reaches the driver)."""
        rows = batches.select(utc_date("batch_ts").alias("d")).distinct().orderBy("d").collect()
        return [r["d"] for r in rows]


__all__ = [
    "DailyLoad",
    "GOLD_TABLES",
    "SILVER_TABLES",
    "Warehouse",
    "land_sources",
    "load_gold",
    "load_silver",
    "rebuild_gold_layer",
    "rebuild_silver_layer",
    "refresh_warehouse",
    "stamped_counts",
]
