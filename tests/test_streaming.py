"""Streaming jobs match their batch equivalents across restarts and replayed micro-batches."""

import os
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockcast.operators.panel import monthly_rollup
from stockcast.sources.tables import read_table
from stockcast.sources.workbooks import restore_workbooks, read_workbook_stream
from stockcast.streaming.job import read_table_stream
from stockcast.streaming.ledgers import ItemIdAssignmentJob, WorkbookIngestJob
from stockcast.streaming.sales import LatestPricesJob, MonthlyTotalsJob
from tests.support.builders import (
    HEADER,
    make_arrow_table,
    make_df,
    make_sale,
    workbook,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.workbook_lines import workbook_lines


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def simulate_crash_before_commit(folder: str, batch_id: int) -> None:
    """Delete a written batch's checkpoint commit so that it is replayed on restart."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(folder, "progress", "commits", name).unlink(
            missing_ok=name.startswith(".")
        )


def make_ledger_workbook(*descriptions: str | None) -> bytes:
    return workbook(
        [HEADER, *(["2020-01-05", name, "6", "1", None, "9"] for name in descriptions)]
    )


def test_monthly_totals_count_each_line_exactly_once(spark, odd_tables, inbox, folder):
    lines = read_table(spark, odd_tables, "ledger_lines")
    stream_df = read_table_stream(spark, inbox, "ledger_lines", files_per_batch=1)

    lines.filter("year(sold_at) >= 2019").repartition(2).write.parquet(
        inbox, mode="append"
    )
    MonthlyTotalsJob(spark, folder).catch_up(stream_df)
    simulate_crash_before_commit(folder, 1)
    lines.filter("year(sold_at) < 2019").write.parquet(inbox, mode="append")
    job = MonthlyTotalsJob(spark, folder)
    job.catch_up(stream_df)

    assert_same_rows(collect_rows(job.read()), collect_rows(monthly_rollup(lines)))


def test_counts_files_once_regardless_of_name_and_keeps_duplicate_rows(
    spark, inbox, folder
):
    duplicate_rows = make_arrow_table(
        [make_sale("S-1", "2020-05-01", 1, 1)] * 2, "ledger_lines"
    )

    def ingest_and_count_lines(*names: str) -> int:
        for name in names:
            pq.write_table(duplicate_rows, f"{inbox}/{name}")
        job = MonthlyTotalsJob(spark, folder)
        job.catch_up(read_table_stream(spark, inbox, "ledger_lines"))
        return job.read().first().lines

    assert ingest_and_count_lines("May.parquet", "May [2].parquet") == 4
    simulate_crash_before_commit(folder, 0)
    assert ingest_and_count_lines("June.parquet", "June {b}*.parquet") == 8


def test_processes_hidden_and_empty_files_but_skips_partial_uploads(
    spark, inbox, folder
):
    job = WorkbookIngestJob(folder, make_df(spark, [], "item_aliases"))
    batches = [{"_north.xlsx": make_ledger_workbook("SOAP"), "zero.xlsx": b""}]
    batches += [{".south.xlsx": make_ledger_workbook("MOP"), "big.xlsx.part": b"PK"}]
    for batch_id, files in enumerate(batches):
        for name, content in files.items():
            Path(inbox, name).write_bytes(content)
        job.catch_up(read_workbook_stream(spark, inbox))
        simulate_crash_before_commit(folder, batch_id)
    assert sorted(row.source_file for row in job.read().collect()) == [
        ".south.xlsx",
        "_north.xlsx",
    ]
    assert job.rejected().select("source_file", "reason").collect() == [
        ("zero.xlsx", "unreadable")
    ]


def test_latest_price_falls_back_when_return_cancels_monthly_sales(
    spark, inbox, folder
):
    job = LatestPricesJob(spark, folder)

    def ingest_and_get_price(*sales: dict) -> tuple:
        make_df(spark, list(sales), "ledger_lines").write.parquet(inbox, mode="append")
        job.catch_up(read_table_stream(spark, inbox, "ledger_lines"))
        return tuple(job.read().filter("item = 'S-1'").first())[1:]

    assert ingest_and_get_price(
        make_sale("S-1", "2020-03-01", None, 5), make_sale("S-2", "2020-01-01", 1, 7)
    ) == (None, None)
    assert ingest_and_get_price(make_sale("S-1", "2020-03-09", 5, 50)) == (
        date(2020, 3, 1),
        11,
    )
    simulate_crash_before_commit(folder, 1)
    assert ingest_and_get_price(make_sale("S-1", "2016-07-09", 2, 16)) == (
        date(2020, 3, 1),
        11,
    )
    assert ingest_and_get_price(make_sale("S-1", "2020-03-20", -5, -50)) == (
        date(2016, 7, 1),
        8,
    )
    assert job.read().filter("item = 'S-2'").first().unit_price == 7


def test_workbooks_are_appended_exactly_once(spark, odd_tables, inbox, folder):
    archive = read_table(spark, odd_tables, "ledger_workbooks")
    job = WorkbookIngestJob(folder, read_table(spark, odd_tables, "item_aliases"))

    restore_workbooks(archive.filter("year(received_at) >= 2018"), inbox)
    job.catch_up(read_workbook_stream(spark, inbox))
    simulate_crash_before_commit(folder, 0)
    restore_workbooks(archive.filter("year(received_at) < 2018"), inbox)
    job.catch_up(read_workbook_stream(spark, inbox, files_per_batch=4))

    expected = [
        {k: v for k, v in line.items() if k != "item"}
        for line in workbook_lines(spark, odd_tables)
    ]
    assert_same_rows(collect_rows(job.read()), expected)
    reason_counts = Counter(row.reason for row in job.rejected().collect())
    assert (
        reason_counts["unreadable"],
        reason_counts["too_narrow"],
        reason_counts["no_header"],
    ) == (2, 1, 3)


def test_running_job_ingests_files_regardless_of_modification_time(
    spark, inbox, folder
):
    job = WorkbookIngestJob(folder, make_df(spark, [], "item_aliases"))
    query = job.start(read_workbook_stream(spark, inbox), every="100 milliseconds")
    try:
        for name, modified_at in {
            "new.xlsx": datetime.now(),
            "old.xlsx": datetime(2001, 1, 1),
        }.items():
            upload_path = Path(inbox, f"{name}.part")
            upload_path.write_bytes(make_ledger_workbook("SOAP"))
            os.utime(upload_path, (modified_at.timestamp(), modified_at.timestamp()))
            upload_path.rename(Path(inbox, name))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.source_file for row in job.read().collect()) == [
        "new.xlsx",
        "old.xlsx",
    ]


def test_item_ids_are_stable_and_assigned_in_arrival_order(spark, inbox, folder):
    registry = make_df(
        spark, [("S-7", "SOAP"), ("S-10", "SOAP"), ("X-99", "MOP")], "item_registry"
    )
    job = ItemIdAssignmentJob(
        folder, make_df(spark, [("COMBB", "COMB")], "item_aliases"), registry
    )

    def ingest_workbook(name: str, year: int, *descriptions: str | None) -> None:
        workbook_row = (name, datetime(year, 1, 1), make_ledger_workbook(*descriptions))
        make_df(spark, [workbook_row], "ledger_workbooks").write.parquet(
            inbox, mode="append"
        )
        job.catch_up(read_table_stream(spark, inbox, "ledger_workbooks"))

    ingest_workbook("z.xlsx", 2020, "COMB", "SOAP", None)
    simulate_crash_before_commit(folder, 0)
    ingest_workbook("a.xlsx", 2019, "BRUSH", "COMBB")

    assert set(job.read().collect()) == {
        ("SOAP", "S-10", False, 1, datetime(2020, 1, 1)),
        ("COMB", "S-11", True, 2, datetime(2019, 1, 1)),
        (None, "S-12", True, 1, datetime(2020, 1, 1)),
        ("BRUSH", "S-13", True, 1, datetime(2019, 1, 1)),
    }
