"""Combine the chart data of a monthly run into a single table of points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from stockcast.operators.profile import with_sparse_flag
from stockcast.plans import outputs
from stockcast.plans.outputs import OutputSpec, OutputFolder
from stockcast.settings import Calendar


def write_chart_points(folder: OutputFolder, calendar: Calendar = Calendar()) -> None:
    """Union the run's chart tables and overwrite ``CHART_POINTS`` with the result.

    ``position`` is the rank, the month of the year, or the 1-based month index within the calendar. The
    ``actual`` series populates ``value``; all other series populate ``forecast``.
    """

    def month_index(month_expr: str) -> str:
        return f"months_between({month_expr}, DATE '{calendar.first_month}') + 1"

    def read_points(
        chart: str,
        output: OutputSpec,
        position: str,
        value: str,
        series: str = "'actual'",
    ) -> DataFrame:
        df = folder.read(output)
        return df.selectExpr(
            f"'{chart}' AS chart",
            "item",
            f"{series} AS series",
            f"bigint({position}) AS position",
            f"if({series} = 'actual', double({value}), NULL) AS value",
            f"if({series} = 'actual', NULL, double({value})) AS forecast",
            *(
                bound if bound in df.columns else f"double(NULL) AS {bound}"
                for bound in ("low", "high")
            ),
        )

    charts = [
        read_points(
            "history", outputs.DEMAND_HISTORY, month_index("year_month"), "pieces"
        ),
        read_points("pareto", outputs.PARETO, "rank", "cum_pct"),
        read_points("season", outputs.SEASONAL_COMPONENT, "month", "seasonal"),
        read_points("month_bars", outputs.MONTH_OF_YEAR_MEAN, "month", "mean_pieces"),
        read_points(
            "backtest",
            outputs.BACKTEST_HISTORY,
            month_index("year_month"),
            "value",
            series="model",
        ),
        read_points(
            "outlook",
            outputs.DEMAND_OUTLOOK,
            month_index("date(month_label)"),
            "pieces",
            series="kind",
        ),
    ]
    sparse_items = folder.read(outputs.DEMAND_HISTORY).filter("sparse")
    folder.write(
        outputs.CHART_POINTS,
        with_sparse_flag(reduce(DataFrame.union, charts), sparse_items),
    )
