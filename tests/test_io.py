"""Landing and reading files: exact round trips and failure on malformed input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from riskledger.plans import ingest
from riskledger.schemas import AGENT_SOURCE_COLUMNS, COVERAGE_SOURCE
from riskledger.sources import files
from riskledger.sources import marks as M
from riskledger.sources import tables

RUN_TS = dt.datetime(2025, 2, 1, 2, 0)


def _write_text(path, text):
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "|".join(COVERAGE_SOURCE.fieldNames())


def test_load_delimited_and_land_snapshot_round_trip(spark, scratch):
    # Two made-up catalogue rows: NULL as an empty field, booleans as 1/0.
    _write_text(f"{scratch}/src", HEADER + "\n"
                "COV001|Auto Basic|Auto||1000.00|5000.50|100.00|500.00|2020-01-01|1||2020-01-01|2021-06-30\n"
                "COV002| Home Plus |Homeowners|Property|2000.00||250.00|1000.00|2019-05-05|0|HX-1|2019-05-05|2019-05-05\n")
    assert ingest.land_coverage_snapshot(spark, f"{scratch}/src", f"{scratch}/bronze").count() == 2
    again = ingest.land_coverage_snapshot(spark, f"{scratch}/src", f"{scratch}/bronze")
    got = sorted(tuple(r) for r in again.collect())
    assert len(got) == 2
    assert got[0][:6] == ("COV001", "Auto Basic", "Auto", None, Decimal("1000.00"), Decimal("5000.50"))
    assert got[0][9] is True and got[1][9] is False
    assert got[1][1] == " Home Plus " and got[1][5] is None and got[1][10] == "HX-1"


def test_load_delimited_fails_on_malformed_line(spark, scratch):
    _write_text(f"{scratch}/bad", HEADER + "\nCOV001|too|few|fields\n")
    with pytest.raises(Exception):
        files.load_delimited(spark, f"{scratch}/bad", COVERAGE_SOURCE).collect()


def test_agent_snapshot_keeps_null_empty_and_spaces(spark, scratch):
    values = [None, "", "  padded ", "Zoë", 'quote "x"', "a,b"]
    rows = [tuple(values[(i + j) % len(values)] for j in range(len(AGENT_SOURCE_COLUMNS))) for i in range(6)]
    agents = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in AGENT_SOURCE_COLUMNS))
    ingest.land_agent_snapshot(agents, f"{scratch}/bronze")
    back = ingest.land_agent_snapshot(agents, f"{scratch}/bronze")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_extract_changes_batches_are_idempotent(spark, scratch):
    source = spark.createDataFrame(
        [("P1", "2025-01-10"), ("P2", "2024-12-31"), ("P3", " "), ("P4", None), ("P1", "2025-01-10")],
        "policy_id string, modified_date string",
    )
    marks = spark.createDataFrame([("policy", dt.datetime(2024, 12, 31))], "table_name string, last_load_date timestamp")
    batch, advanced = ingest.extract_changes(source, marks, "policy", f"{scratch}/bronze", RUN_TS)
    assert sorted(tuple(r) for r in batch.collect()) == [("P1", "2025-01-10"), ("P1", "2025-01-10")]
    assert M.mark_date(advanced, "policy") == dt.date(2025, 1, 10)
    batch2, _ = ingest.extract_changes(source, marks, "policy", f"{scratch}/bronze", RUN_TS)
    assert batch2.count() == 2
    assert files.scan_csv_raw(spark, f"{scratch}/bronze", ["policy_id", "modified_date"]).count() == 2


def test_json_documents_round_trip(spark, scratch):
    from riskledger.schemas import CUSTOMER_DOCUMENT

    # Made-up customer documents, one missing its address object.
    docs = spark.createDataFrame(
        [("C1", " Ann ", None, None, None, None, "F", ("1 Main", None, "PARIS ", "tx", "75001"), None, ("web", "2020-01-01", "2021-01-01")),
         ("C1", "Ann", "Lee", "a@example.com", "555-0101", "1990-01-01", "f", None, ("M", "x", "N/A", "low", "sms", "2020-01-01"), None)],
        CUSTOMER_DOCUMENT,
    )
    docs.write.json(f"{scratch}/src")
    back = ingest.land_customer_documents(spark, f"{scratch}/src", f"{scratch}/bronze")
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_json_array_file_gives_one_row_per_element(spark, scratch):
    import os

    from riskledger.schemas import CUSTOMER_DOCUMENT

    os.makedirs(f"{scratch}/arr", exist_ok=True)
    # A made-up export holding one JSON array of two customer documents.
    with open(f"{scratch}/arr/customers.json", "w", encoding="utf-8") as fh:
        fh.write('[\n {"id": "C1", "address": {"city": "Lyon"}},\n {"id": "C2", "meta": {"modifiedDate": "2024-01-01"}}\n]\n')
    docs = files.scan_json_documents(spark, f"{scratch}/arr", CUSTOMER_DOCUMENT, multi_line=True)
    got = sorted((r.id, r.address.city if r.address else None, r.meta.modifiedDate if r.meta else None) for r in docs.collect())
    assert got == [("C1", "Lyon", None), ("C2", None, "2024-01-01")]


@pytest.mark.parametrize("stop_at", [1, 2])
def test_interrupted_replacement_keeps_the_table(spark, scratch, monkeypatch, stop_at):
    path = f"{scratch}/silver/claims"
    tables.replace_table(spark.range(3), path)
    moves, rename = [], tables.move

    def stopping(*args):
        moves.append(args)
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(tables, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        tables.replace_table(spark.range(5), path)
    monkeypatch.setattr(tables, "move", rename)
    assert tables.table_exists(spark, path)
    assert spark.read.parquet(path).count() == (3 if stop_at == 1 else 5)


def test_a_lost_table_is_not_an_empty_one(spark, scratch):
    path = f"{scratch}/claims"
    assert not tables.table_exists(spark, path)
    tables.replace_table(spark.range(3), path)
    tables.move(spark, path, f"{scratch}/_replaced/claims-0123456789ab")
    with pytest.raises(FileNotFoundError):
        tables.table_exists(spark, path)
