import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from stockcast.sources import staging
from stockcast.sources.csv_files import export_csv, scan_csv, table_name
from stockcast.sources.tables import SCHEMAS
from stockcast.sources.targets import CatalogTarget
from stockcast.sources.versioned import MergeOnReadTable, VersionedTable
from tests.support.builders import make_df, make_sale
from tests.support.compare import assert_same_rows, read_csv_rows, collect_rows
from tests.support.odd_tables import EDGE_CASE_TEXTS


def list_files(folder: Path, pattern: str) -> list[Path]:
    return sorted(folder.glob(pattern))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ' ,"\\\r\n\t#a\x00\ufeff\u2028\U0001f33f'
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product(alphabet, repeat=length)
    ]
    schema = "first string, n int, last string"
    path = str(tmp_path / "texts.csv")
    export_csv(
        make_df(spark, [(text, n, text) for n, text in enumerate(texts)], schema), path
    )
    expected = [
        {"first": t or None, "n": n, "last": t or None} for n, t in enumerate(texts)
    ]
    assert_same_rows(collect_rows(scan_csv(spark, path, schema)), expected)


def test_sorted_csv_export_is_readable_without_spark(spark, tmp_path):
    df = make_df(
        spark, list(enumerate(EDGE_CASE_TEXTS)), "n int, text string"
    ).repartition(3)
    export_csv(df, str(tmp_path), order_by=["n"])
    assert [row["text"] for row in read_csv_rows(tmp_path)] == EDGE_CASE_TEXTS


def test_scan_csv_infers_schema_for_single_file(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("item,pieces,price\nS-1,3,2.5\n")
    assert scan_csv(spark, str(path)).collect() == [("S-1", 3, 2.5)]
    assert table_name(str(path)) == "prices"


def test_replace_years_overwrites_only_matching_partitions(spark, tmp_path):
    def make_lines_df(*sales):
        return make_df(
            spark,
            [make_sale("S-1", day, 1, amount) for day, amount in sales],
            "ledger_lines",
        )

    staging.stage_by_year(
        make_lines_df(("2019-12-31", 1), ("2020-01-01", 2), ("2020-06-01", 3)),
        str(tmp_path),
    )
    files_before = list_files(tmp_path, "year=2019/*.parquet")
    staging.replace_years(make_lines_df(("2020-02-02", 9)), str(tmp_path))

    staged_df = staging.read_staged(
        spark, str(tmp_path), f"{SCHEMAS['ledger_lines']}, year int"
    )
    assert sorted(staged_df.select("year", "amount").collect()) == [
        (2019, 1),
        (2020, 9),
    ]
    assert list_files(tmp_path, "year=2019/*.parquet") == files_before


@pytest.mark.parametrize("write", [staging.stage_by_year, staging.replace_years])
def test_year_partitioned_write_does_not_sort(spark, tmp_path, write):
    lines_df = spark.range(0, 700, numPartitions=1).selectExpr(
        "id", "make_timestamp_ntz(2015 + int(id % 7), 1, 1, 0, 0, 0) AS sold_at"
    )
    write(lines_df, str(tmp_path))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    assert sorted(spark.read.parquet(str(tmp_path)).select("id", "year").collect()) == [
        (n, 2015 + n % 7) for n in range(700)
    ]


@pytest.mark.parametrize("write", [export_csv, staging.stage_table])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_read_staged_rejects_incomplete_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="unfinished"):
        staging.read_staged(spark, str(tmp_path), "item string")


def test_publish_overwrites_table_missing_from_catalog(spark, tmp_path):
    location = str(tmp_path / "shared tables")
    CatalogTarget("last_month", location).publish_tables(
        spark, {"Plan": spark.range(5)}
    )
    target = CatalogTarget("this_month", location)
    for size in (3, 2):
        target.publish_tables(spark, {"Plan": spark.range(size)})
        assert target.read(spark, "Plan").count() == size
    assert [path.name for path in tmp_path.iterdir()] == ["shared tables"]


def test_failed_commit_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.commit(spark.range(2), "first [a/b]")
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            "lost",
        )
    assert (table.labels(), table.read().count()) == (["first [a/b]"], 2)

    table.commit(spark.range(3), "second")
    table.commit(spark.range(4), "third")
    assert table.labels() == ["first [a/b]", "second", "third"]
    assert (table.read(as_of="second").count(), table.read().count()) == (3, 4)


def test_versioned_table_works_after_old_versions_are_deleted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for size in (1, 2, 3):
        table.commit(spark.range(size), "update")
    for old_version_dir in list_files(tmp_path, "*")[:-1]:
        shutil.rmtree(old_version_dir)
    table.commit(spark.range(4), "update")
    assert (table.version(), table.read().count()) == (4, 4)


def test_merge_on_read_table_compacts_and_stays_idempotent_after_cleanup(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, n bigint", "id", sum_by_id, fan_in=3
    )
    for batch_id in range(1, 51):
        table.add(
            spark.sql(f"SELECT {batch_id % 2}L AS id, 1L AS n"), f"batch-{batch_id}"
        )
        live_dirs = table.live_folders()
        assert len(live_dirs) == sum(map(int, np.base_repr(batch_id, 3)))
        for stale_dir in set(list_files(tmp_path, "*")) - {
            tmp_path / name for name in live_dirs
        }:
            shutil.rmtree(stale_dir)
    table.add(spark.sql("SELECT 1L AS id, 1L AS n"), "batch-1")
    assert sorted(table.read().collect()) == [(0, 25), (1, 25)]
    assert (
        table.read_keys(spark.range(1, 3)).collect()
        == table.read_keys(spark.range(1, 500)).collect()
        == [(1, 25)]
    )


def test_publish_failure_on_last_table_leaves_all_tables_unchanged(spark, tmp_path):
    target = CatalogTarget("interrupted", str(tmp_path))
    names = ["a", "b", "c", "d", "e"]
    target.publish_tables(spark, dict.fromkeys(names, spark.range(2)))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(PySparkException):
        target.publish_tables(
            spark, dict.fromkeys(names, spark.range(5)) | {"e": failing_df}
        )
    assert [target.read(spark, name).count() for name in names] == [2] * 5
