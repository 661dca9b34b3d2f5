"""Read back the published tables to validate what the dashboard will show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.numbers import sum_amount
from stockcast.plans import outputs
from stockcast.settings import Calendar
from stockcast.sources.csv_files import table_name
from stockcast.sources.targets import Target


def table_totals(
    spark: SparkSession, target: Target, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute control totals per published table: row count, distinct items and main measure sum."""
    measure_columns = {
        outputs.LINES_CSV: "amount",
        outputs.BACKTEST_REPORT: "actual",
        outputs.plan_report(calendar): "unit_price",
    }

    def compute_totals(report: outputs.OutputSpec) -> DataFrame:
        name = table_name(report.name)
        return target.read(spark, name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT item) AS item_count",
            f"double(sum({measure_columns.get(report, 'NULL')})) AS total",
        )

    return reduce(
        DataFrame.unionByName, map(compute_totals, outputs.published_outputs(calendar))
    )


def item_overview(
    spark: SparkSession, target: Target, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return one row per published item with its description, sales, test-year demand and plan."""

    def read_report(report: outputs.OutputSpec) -> DataFrame:
        return target.read(spark, table_name(report.name))

    sales = (
        read_report(outputs.LINES_CSV)
        .groupBy("item")
        .agg(F.expr("count(*) AS lines"), sum_amount().alias("amount"))
    )
    test_year_demand = (
        read_report(outputs.BACKTEST_REPORT)
        .groupBy("item")
        .agg(F.expr(f"sum(actual) AS actual_{calendar.last_year}"))
    )
    plan = read_report(outputs.plan_report(calendar)).select(
        "item", "unit_price", "pieces", "eoq", "rop"
    )
    overview = read_report(outputs.MAPPING)
    for item_metrics in (sales, test_year_demand, plan):
        overview = overview.join(item_metrics, "item", "left")
    return overview
