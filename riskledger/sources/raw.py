"""The raw source tables, as extracted from the operational systems.

Each source is one Parquet dataset named after the table inside a source
folder: ``coverages``, ``agents``, ``customer_docs``, ``policies``,
``claims`` and ``load_marks``.  Change batches (``policies``, ``claims``)
carry ``batch_ts``, the UTC time the batch landed; so do ``agent_snapshots``
and ``customer_batches``, which only the jobs on past loads need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.schemas import (
    AGENT_SOURCE_COLUMNS,
    CLAIM_SOURCE_COLUMNS,
    COVERAGE_SOURCE,
    CUSTOMER_DOCUMENT,
    LOAD_MARKS,
    POLICY_SOURCE_COLUMNS,
)
from riskledger.sources.tables import find_paths


class RawSources:
    """Reads the raw source tables from one folder, under declared columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def claims(self) -> DataFrame:
        return self._read("claims").select(*CLAIM_SOURCE_COLUMNS, "batch_ts")

    def policies(self) -> DataFrame:
        return self._read("policies").select(*POLICY_SOURCE_COLUMNS, "batch_ts")

    def agents(self) -> DataFrame:
        return self._read("agents").select(*AGENT_SOURCE_COLUMNS)

    def agent_snapshots(self) -> DataFrame:
        return self._read("agent_snapshots").select(*AGENT_SOURCE_COLUMNS, "batch_ts")

    def customer_batches(self) -> DataFrame:
        return self._read("customer_batches").select(*CUSTOMER_DOCUMENT.fieldNames(), "batch_ts")

    def coverages(self) -> DataFrame:
        return self._read("coverages").select(*[f.name for f in COVERAGE_SOURCE.fields])

    def customer_docs(self) -> DataFrame:
        return self._read("customer_docs").select(*CUSTOMER_DOCUMENT.fieldNames())

    def not_taken(self, name: str, taken: set[str]) -> tuple[DataFrame, list[str]]:
        """The rows of table ``name`` to load into a table that has taken in the batches ``taken``, and their batches.

        A plain source folder has no batches: all of its rows are to load.
        """
        return getattr(self, name)(), []

    def load_marks(self) -> DataFrame:
        return self._read("load_marks").select(*LOAD_MARKS.fieldNames())


class LandedRun(RawSources):
    """What one run landed in its bronze folder, beside the folders of earlier runs.

    The run's own rows are those that its gates check.  What a table has to
    load are the rows of all runs that it has not taken in yet, so those held
    back by a failed gate or a stopped run come with the next good one.
    """

    def __init__(self, spark: SparkSession, bronze: str, run: str):
        super().__init__(spark, f"{bronze.rstrip('/')}/{run}")
        self.bronze, self.run = bronze.rstrip("/"), run

    @property
    def complete(self) -> str:
        """The marker of a run that has landed all of its sources."""
        return f"{self.folder}/_LANDED"

    def not_taken(self, name: str, taken: set[str]) -> tuple[DataFrame, list[str]]:
        landed = [path.split("/")[-2] for path in find_paths(self.spark, f"{self.bronze}/*/_LANDED")]
        waiting = [run for run in landed if run not in taken and run <= self.run]
        own = getattr(self, name)()
        if not waiting:
            return own.limit(0), []
        return self.spark.read.parquet(*[f"{self.bronze}/{run}/{name}.parquet" for run in waiting]).select(own.columns), waiting
