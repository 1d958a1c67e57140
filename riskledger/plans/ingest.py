"""Ingest jobs: source to bronze, and the load marks that drive them.

Snapshots (coverage, agent, customer) replace the previous bronze copy;
change extracts (policy, claims) add one batch per run, named by the UTC run
time, and move the source mark to the newest change landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.cleanse import parse_date
from riskledger.schemas import AGENT_SOURCE_COLUMNS, COVERAGE_SOURCE, CUSTOMER_DOCUMENT
from riskledger.sources import files
from riskledger.sources import marks as M


def land_coverage_snapshot(spark: SparkSession, source_path: str, bronze_path: str) -> DataFrame:
    """Bulk-loads the pipe-delimited coverage file and overwrites the bronze CSV snapshot.

    Returns the snapshot read back under the declared schema.
    """
    source = files.load_delimited(spark, source_path, COVERAGE_SOURCE, sep="|")
    files.land_csv_snapshot(source, bronze_path)
    return files.scan_csv_typed(spark, bronze_path, COVERAGE_SOURCE)


def land_agent_snapshot(agents: DataFrame, bronze_path: str) -> DataFrame:
    """Copies the whole agent table to the bronze CSV snapshot, every value as text."""
    spark = agents.sparkSession
    files.land_csv_snapshot(agents.select(*AGENT_SOURCE_COLUMNS), bronze_path)
    return files.scan_csv_raw(spark, bronze_path, AGENT_SOURCE_COLUMNS)


def land_customer_documents(spark: SparkSession, source_path: str, bronze_path: str) -> DataFrame:
    """Copies customer documents untransformed to bronze as JSON Lines; reads them back."""
    docs = files.scan_json_documents(spark, source_path, CUSTOMER_DOCUMENT)
    files.land_json_snapshot(docs, bronze_path)
    return files.scan_json_documents(spark, bronze_path, CUSTOMER_DOCUMENT)


def changes_since(source: DataFrame, mark: dt.date, ts_col: str = "modified_date", inclusive: bool = False) -> DataFrame:
    """Source rows whose ISO change date is later than the mark (NULL and blank never are)."""
    changed = parse_date(ts_col)
    keep = changed >= F.lit(mark) if inclusive else changed > F.lit(mark)
    return source.where(keep)


def extract_changes(
    source: DataFrame,
    marks: DataFrame,
    mark_name: str,
    bronze_root: str,
    run_ts: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Lands the rows changed since a source mark as a new bronze batch.

    Returns the batch read back (all text) and the control table with the
    mark advanced to the newest change landed.  Rerunning one run time
    replaces only that batch.
    """
    spark = source.sparkSession
    mark = M.mark_date(marks, mark_name)
    columns = source.columns
    path = files.land_csv_batch(changes_since(source, mark), bronze_root, run_ts)
    batch = files.scan_csv_raw(spark, path, columns)
    newest = batch.select(parse_date("modified_date").alias("d")).agg(F.max("d").alias("newest_date"))
    advanced = M.advance_marks(marks, newest.select(F.lit(mark_name).alias("table_name"), "newest_date"))
    return batch, advanced


# --- reference SQL (DuckDB) over the raw views ------------------------------------------


def _mark_sql(name: str) -> str:
    return (f"COALESCE((SELECT CAST(last_load_date AT TIME ZONE 'UTC' AS DATE) FROM load_marks "
            f"WHERE table_name = '{name}'), DATE '1900-01-01')")


def _changed_sql(table: str, mark_name: str, columns: list[str]) -> str:
    return (f"SELECT {', '.join(columns)} FROM {table} "
            f"WHERE CAST(NULLIF(TRIM(modified_date), '') AS DATE) > {_mark_sql(mark_name)}")


def _reference_sql() -> dict[str, str]:
    from riskledger.schemas import CLAIM_SOURCE_COLUMNS, POLICY_SOURCE_COLUMNS

    never = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"
    seeds = ", ".join(f"('{t}')" for t in M.MARKED_TABLES)
    silver_marks = ", ".join(f"'{t}'" for t in M.SILVER_MARKS)
    reset = f"""
SELECT COALESCE(m.table_name, s.table_name) AS table_name,
       CASE WHEN COALESCE(m.table_name, s.table_name) IN ({silver_marks}) THEN {never}
            ELSE COALESCE(m.last_load_date, {never}) END AS last_load_date
FROM load_marks m FULL OUTER JOIN (VALUES {seeds}) s(table_name) ON m.table_name = s.table_name"""
    newest = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, MAX(CAST(NULLIF(TRIM(modified_date), '') AS DATE)) AS newest "
        f"FROM ({_changed_sql(table, name, ['modified_date'])})"
        for name, table in [("policy", "policies"), ("claims", "claims")]
    )
    advance = f"""
SELECT m.table_name, CASE WHEN n.newest IS NOT NULL
                          THEN GREATEST(m.last_load_date, CAST(n.newest AS TIMESTAMP) AT TIME ZONE 'UTC')
                          ELSE m.last_load_date END AS last_load_date
FROM load_marks m LEFT JOIN ({newest}) n USING (table_name)"""
    return {
        "extract_policy_changes": _changed_sql("policies", "policy", POLICY_SOURCE_COLUMNS),
        "extract_claim_changes": _changed_sql("claims", "claims", CLAIM_SOURCE_COLUMNS),
        "reset_load_marks": reset,
        "advance_load_marks": advance,
        "land_agent_snapshot": f"SELECT {', '.join(AGENT_SOURCE_COLUMNS)} FROM agents",
        "land_coverage_snapshot": f"SELECT {', '.join(COVERAGE_SOURCE.fieldNames())} FROM coverages",
        "land_customer_documents": f"SELECT {', '.join(CUSTOMER_DOCUMENT.fieldNames())} FROM customer_docs",
    }


REFERENCE_SQL = _reference_sql()
