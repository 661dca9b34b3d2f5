"""Names, schemas and storage for the outputs of a monthly run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockcast.cluster import run_concurrently
from stockcast.models import MODELS
from stockcast.operators.inventory import PLAN_SCHEMA
from stockcast.operators.outlook import forecast_column
from stockcast.operators.scoring import METRICS
from stockcast.settings import Calendar
from stockcast.sources.csv_files import export_csv, scan_csv
from stockcast.sources.staging import read_staged, stage_table
from stockcast.sources.tables import SALE_COLUMNS, SCHEMAS, column_names


@dataclass(frozen=True)
class OutputSpec:
    """An output's name and schema. Names ending in ``.csv`` are CSV reports; the rest are Parquet."""

    name: str
    schema: str

    @property
    def is_csv(self) -> bool:
        return self.name.endswith(".csv")


_SHEET_ROW = "source_file string, row_idx int"

# Written by extract_and_transform.
CHECKED_ROWS = OutputSpec(
    "checked_rows", f"{_SHEET_ROW}, {SALE_COLUMNS}, verdict string, bad_text string"
)
QUARANTINE = OutputSpec(
    "quarantine", f"{_SHEET_ROW}, reason string, bad_text string, fatal boolean"
)
LINES = OutputSpec("clean_lines", f"{_SHEET_ROW}, {SALE_COLUMNS}, item string")
LINES_CSV = OutputSpec("clean_df.csv", f"{SALE_COLUMNS}, item string")
MAPPING = OutputSpec("item_id_mapping.csv", SCHEMAS["item_registry"])

# Written by descriptive_analysis.
VOLATILITY = OutputSpec(
    "volatility.csv", "item string, std_train double, std_test double, rank bigint"
)
SPARSITY = OutputSpec(
    "zero_demand.csv", "item string, zero_months bigint, zero_pct double, rank bigint"
)
PARETO = OutputSpec(
    "pareto.csv",
    "item string, amount decimal(28,2), share double, cum_pct double, rank bigint",
)
DEMAND_HISTORY = OutputSpec(
    "demand_history",
    "item string, year_month date, pieces double, period string, sparse boolean",
)
SEASONAL_COMPONENT = OutputSpec(
    "seasonal_component", "item string, month int, seasonal double"
)
MONTH_OF_YEAR_MEAN = OutputSpec(
    "month_of_year_mean",
    "item string, month int, mean_pieces double, low double, high double",
)
PANEL = OutputSpec(
    "monthly_panel",
    "item string, year_month date, year int, month int, pieces double, amount decimal(28,2)",
)

# Written by predictive_analysis, along with forecast_report and plan_report below.
BACKTEST_REPORT = OutputSpec(
    "test_data_forecasts.csv",
    ", ".join(
        [
            "item string, year int, month int",
            *(f"{m} double" for m in [*MODELS, "actual"]),
        ]
    ),
)
METRICS_REPORT = OutputSpec(
    "test_data_model_metrics.csv",
    ", ".join(
        ["item string", *(f"{m}_{metric} double" for m in MODELS for metric in METRICS)]
    ),
)
BACKTEST_HISTORY = OutputSpec(
    "backtest_history",
    "item string, model string, year_month date, value double, actual double",
)
DEMAND_OUTLOOK = OutputSpec(
    "demand_outlook", "item string, month_label string, kind string, pieces bigint"
)
CHART_POINTS = OutputSpec(
    "chart_points",
    "chart string, item string, series string, position bigint, sparse boolean, "
    "value double, forecast double, low double, high double",
)


def forecast_report(calendar: Calendar) -> OutputSpec:
    """Return the spec for the planners' forecast report, with a column per month of the plan year."""
    month_fields = (
        f"{forecast_column(month)} bigint" for month in calendar.plan_months
    )
    return OutputSpec(
        f"forecast_{calendar.plan_year}.csv", ", ".join(["item string", *month_fields])
    )


def plan_report(calendar: Calendar) -> OutputSpec:
    """Return the spec for the plan year's report of order quantities and reorder points."""
    return OutputSpec(f"EOQ_ROP_{calendar.plan_year}_annual.csv", PLAN_SCHEMA)


def published_outputs(calendar: Calendar) -> list[OutputSpec]:
    """Return the specs of the five dashboard reports, published as tables named after their files."""
    return [MAPPING, LINES_CSV, BACKTEST_REPORT, METRICS_REPORT, plan_report(calendar)]


class OutputFolder:
    """A run's output directory. Writes overwrite existing data; reads fail on incomplete outputs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def path_of(self, output: OutputSpec) -> str:
        """Return the path of an output."""
        return f"{self.path}/{output.name}"

    def read(self, output: OutputSpec) -> DataFrame:
        """Read an output using its declared schema."""
        reader = scan_csv if output.is_csv else read_staged
        return reader(self.spark, self.path_of(output), output.schema)

    def write(self, output: OutputSpec, df: DataFrame) -> None:
        """Write the columns of ``df`` that are declared in the output's schema."""
        writer = export_csv if output.is_csv else stage_table
        writer(df.selectExpr(*column_names(output.schema)), self.path_of(output))

    def write_all(self, builders: Mapping[OutputSpec, Callable[[], DataFrame]]) -> None:
        """Build and write independent outputs concurrently."""

        def build_and_write(output: OutputSpec) -> None:
            self.write(output, builders[output]())

        run_concurrently(
            self.spark, [partial(build_and_write, output) for output in builders]
        )
