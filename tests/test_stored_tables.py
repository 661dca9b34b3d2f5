"""Stored table updates are idempotent, order-independent and equivalent to a full rebuild."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from stockcast.operators.inventory import plan_with_weights
from stockcast.operators.panel import demand_series, densify_monthly
from stockcast.operators.revisions import latest_revisions, merge_revisions
from stockcast.plans.backfill import backfill_runs, read_runs
from stockcast.plans.model_states import ModelStateStore
from stockcast.plans.registry import ItemRegistry
from stockcast.plans.revised_ledgers import RevisedLedgerTable
from stockcast.plans.stored_panel import StoredPanel
from stockcast.plans.stored_plan import StoredPlan
from stockcast.queries.inputs import sheet_description_stats
from stockcast.queries.updates_sql import MONTHLY_RUN_BACKFILL
from stockcast.sources.tables import read_table
from stockcast.streaming.sales import LatestPricesJob
from tests.support.builders import make_df, make_sale
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def lines(spark, odd_tables):
    return read_table(spark, odd_tables, "ledger_lines")


@pytest.fixture
def revisions(spark, odd_tables):
    return read_table(spark, odd_tables, "ledger_revisions")


def test_backfill_rerun_writes_only_missing_runs(
    spark, odd_tables, lines, tmp_path, monkeypatch
):
    backfill_runs(lines, str(tmp_path), through=date(2016, 3, 1))
    initial_files = set(tmp_path.glob("*/*.parquet"))
    assert len(initial_files) == 3

    backfill_runs(lines, str(tmp_path))
    all_files = set(tmp_path.glob("*/*.parquet"))
    monkeypatch.delattr("stockcast.plans.backfill.arrival_totals")
    backfill_runs(lines, str(tmp_path))
    assert initial_files < all_files == set(tmp_path.glob("*/*.parquet"))
    assert_matches_sql(
        read_runs(spark, str(tmp_path)), MONTHLY_RUN_BACKFILL, odd_tables
    )


def test_registry_ignores_already_registered_descriptions(spark, odd_tables, tmp_path):
    registry = ItemRegistry(
        str(tmp_path), read_table(spark, odd_tables, "item_registry")
    )
    registry.add(sheet_description_stats(spark, odd_tables), "first")
    expected = collect_rows(registry.read())
    registry.add(sheet_description_stats(spark, odd_tables), "again")
    assert_same_rows(collect_rows(registry.read()), expected)


def test_applying_revisions_is_idempotent_and_order_independent(
    lines, revisions, tmp_path
):
    ledgers = RevisedLedgerTable(str(tmp_path), lines)
    for batch_filter in (
        "revision_id IN (3, 4)",
        "revision_id > 4",
        "true",
        "revision_id = 2",
    ):
        ledgers.apply(revisions.filter(batch_filter))
    expected_df = merge_revisions(lines, latest_revisions(revisions))
    assert_same_rows(collect_rows(ledgers.write_merged()), collect_rows(expected_df))


def test_incremental_revision_writes_only_affected_file(
    spark, lines, revisions, tmp_path
):
    ledgers = RevisedLedgerTable(str(tmp_path), lines)
    ledgers.apply(revisions.filter("revision_id != 2"))
    ledgers.write_merged()
    existing_files = set(tmp_path.rglob("*.parquet"))
    ledgers.apply(revisions.filter("revision_id = 2"))
    assert_same_rows(
        collect_rows(ledgers.write_merged()),
        collect_rows(merge_revisions(lines, latest_revisions(revisions))),
    )
    assert [row["revision_id"] for row in read_new_rows(existing_files, tmp_path)] == [
        2
    ]


def test_late_arriving_line_writes_rows_only_for_affected_item(spark, lines, tmp_path):
    panel = StoredPanel(spark, f"{tmp_path}/panel")
    prices = LatestPricesJob(spark, f"{tmp_path}/prices")
    late_df = make_df(spark, [make_sale("line", "2017-03-04", 1, 5)], "ledger_lines")
    for label, batch_df in {"all": lines, "late": late_df}.items():
        existing_files = set(tmp_path.rglob("*.parquet"))
        panel.merge(batch_df, label)
        prices.add_batch(batch_df, label)
    assert [row["item"] for row in read_new_rows(existing_files, tmp_path)] == [
        "line"
    ] * 3


def read_new_rows(existing_files: set, folder) -> list[dict]:
    current_files = set(folder.rglob("*.parquet"))
    assert existing_files <= current_files
    return [
        row
        for path in current_files - existing_files
        for row in pq.read_table(path).to_pylist()
    ]


def test_panel_merges_each_batch_exactly_once(spark, lines, tmp_path):
    panel = StoredPanel(spark, str(tmp_path))
    for batch_filter in (
        "year(sold_at) > 2019",
        "year(sold_at) < 2019",
        "year(sold_at) = 2019",
    ) * 2:
        panel.merge(lines.filter(batch_filter), batch_filter)
    expected_df = densify_monthly(lines).drop("year", "month")
    assert_same_rows(
        collect_rows(panel.read().drop("action")), collect_rows(expected_df)
    )


def test_incremental_replan_matches_full_rebuild(spark, tables, tmp_path):
    lines, revisions, exceptions = (
        read_table(spark, tables, name)
        for name in ("ledger_lines", "ledger_revisions", "price_exceptions")
    )
    original_series = demand_series(lines)
    revised_series = demand_series(merge_revisions(lines, latest_revisions(revisions)))
    plan = StoredPlan(str(tmp_path), exceptions)
    plan.rebuild(original_series)
    changed_df = plan.revise(
        lines, latest_revisions(revisions), make_df(spark, [], "excluded_items")
    )
    assert 0 < changed_df.count() < original_series.count()
    assert_same_rows(
        collect_rows(plan.read()),
        collect_rows(plan_with_weights(revised_series, exceptions)),
    )


def test_model_state_advance_is_idempotent_and_enforces_month_order(
    spark, lines, tmp_path
):
    store = ModelStateStore(spark, str(tmp_path))
    january = date(2021, 1, 1)
    store.start(demand_series(lines), weights=None)
    with pytest.raises(ValueError, match="month before 2021-02-01"):
        store.advance(lines, date(2021, 2, 1))

    store.advance(lines, january)
    expected = collect_rows(store.after(january))
    store.start(demand_series(lines), weights=None)
    store.advance(lines, january)
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(collect_rows(store.after(january)), expected)
