"""The monthly pipeline and its stages. Each query writes its outputs and returns a summary read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import new_scratch_path
from stockcast.models import MODELS
from stockcast.operators.panel import unpack_series, with_calendar_parts
from stockcast.plans import outputs, stages
from stockcast.plans.dashboard import item_overview
from stockcast.plans.outputs import OutputFolder
from stockcast.plans.refresh import run_refresh
from stockcast.queries.inputs import planned_series, workbook_folder
from stockcast.settings import Calendar
from stockcast.sources.planner_lists import PlannerLists
from stockcast.sources.tables import read_table
from stockcast.sources.targets import scratch_target
from stockcast.sources.workbooks import read_workbooks


def extract_and_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Extract typed sales lines from all workbooks, with canonical descriptions and item IDs."""
    folder = OutputFolder(spark, new_scratch_path(spark, "extract"))
    workbooks = read_workbooks(spark, workbook_folder(spark, tables))
    stages.extract_and_transform(
        workbooks, read_table(spark, tables, "item_aliases"), folder
    )
    return folder.read(outputs.LINES)


def descriptive_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Run the profiling stage and return each item's volatility, sparsity, revenue and staged month count."""
    folder = OutputFolder(spark, new_scratch_path(spark, "describe"))
    lines = read_table(spark, tables, "ledger_lines")
    stages.descriptive_analysis(
        lines, read_table(spark, tables, "excluded_items"), folder
    )

    profiles = folder.read(outputs.VOLATILITY)
    for report in (outputs.SPARSITY, outputs.PARETO):
        profiles = profiles.join(folder.read(report), "item")
    month_counts = (
        folder.read(outputs.PANEL).groupBy("item").count().toDF("item", "staged_months")
    )
    return (
        profiles.drop("rank")
        .join(month_counts, "item", "left")
        .fillna(0, "staged_months")
    )


def predictive_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Run the forecasting stage and return each planned item's Holt-Winters inventory plan and MAD per model."""
    folder = OutputFolder(spark, new_scratch_path(spark, "predict"))
    folder.write(
        outputs.PANEL, with_calendar_parts(unpack_series(planned_series(spark, tables)))
    )
    stages.predictive_analysis(read_table(spark, tables, "price_exceptions"), folder)

    error_metrics = folder.read(outputs.METRICS_REPORT).select(
        "item", *(f"{m}_mad" for m in MODELS)
    )
    return folder.read(outputs.plan_report(Calendar())).join(error_metrics, "item")


def full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full monthly pipeline into a new catalog database and summarize its tables per item."""
    folder = OutputFolder(spark, new_scratch_path(spark, "refresh"))
    target = scratch_target(spark)
    run_refresh(
        workbook_folder(spark, tables), folder, target, PlannerLists.read(spark, tables)
    )
    return item_overview(spark, target)


def refresh_chart_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly pipeline and return the data points for all charts, including error bars."""
    folder = OutputFolder(spark, new_scratch_path(spark, "refresh"))
    run_refresh(
        workbook_folder(spark, tables),
        folder,
        scratch_target(spark),
        PlannerLists.read(spark, tables),
    )
    return folder.read(outputs.CHART_POINTS)
