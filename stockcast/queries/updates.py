"""Incremental updates and backfills for stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import run_concurrently, new_scratch_path
from stockcast.operators.revisions import latest_revisions
from stockcast.plans.backfill import backfill_runs, read_runs
from stockcast.plans.model_states import ModelStateStore
from stockcast.plans.revised_ledgers import RevisedLedgerTable
from stockcast.plans.stored_panel import StoredPanel
from stockcast.plans.stored_plan import StoredPlan
from stockcast.queries.inputs import planned_series
from stockcast.settings import Calendar, SmoothingWeights
from stockcast.sources.tables import read_table


def monthly_run_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the scheduled monthly runs, each using the sales history as of its run time."""
    path = new_scratch_path(spark, "runs")
    backfill_runs(read_table(spark, tables, "ledger_lines"), path)
    return read_runs(spark, path)


def merge_revised_ledgers(spark: SparkSession, tables: str) -> DataFrame:
    """Merge updated, deleted and new files into the stored lines and return a per-file summary."""
    ledgers = RevisedLedgerTable(
        new_scratch_path(spark, "ledgers"), read_table(spark, tables, "ledger_lines")
    )
    ledgers.apply(read_table(spark, tables, "ledger_revisions"))
    _, summary = run_concurrently(spark, [ledgers.write_merged, ledgers.summary])
    return summary


def upsert_monthly_panel(
    spark: SparkSession,
    tables: str,
    *,
    stored_until: datetime = datetime(2020, 7, 1, 6),
) -> DataFrame:
    """Store the monthly panel as of ``stored_until``, then upsert the data received after that."""
    lines = read_table(spark, tables, "ledger_lines")
    cutoff_predicate = f"received_at <= TIMESTAMP_NTZ '{stored_until}'"
    panel = StoredPanel(spark, new_scratch_path(spark, "panel"))
    panel.merge(lines.filter(cutoff_predicate), "known")
    panel.merge(lines.filter(f"NOT {cutoff_predicate}"), "later")
    return panel.read()


def replan_changed_items(spark: SparkSession, tables: str) -> DataFrame:
    """Store the plan, then recompute it only for items whose history is changed by revisions."""
    lines, excluded = (
        read_table(spark, tables, name) for name in ("ledger_lines", "excluded_items")
    )
    plan = StoredPlan(
        new_scratch_path(spark, "plan"), read_table(spark, tables, "price_exceptions")
    )
    plan.rebuild(planned_series(spark, tables))
    return plan.revise(
        lines, latest_revisions(read_table(spark, tables, "ledger_revisions")), excluded
    )


def holt_winters_state_update(
    spark: SparkSession, tables: str, *, months: int = 3
) -> DataFrame:
    """Store the Holt-Winters states, then update them for each of the plan year's first ``months`` months."""
    lines = read_table(spark, tables, "ledger_lines")
    closed_months = Calendar().plan_months[:months]
    state_store = ModelStateStore(spark, new_scratch_path(spark, "states"))
    state_store.start(planned_series(spark, tables), SmoothingWeights())
    for month in closed_months:
        state_store.advance(lines, month)
    return reduce(DataFrame.unionByName, map(state_store.after, closed_months))
