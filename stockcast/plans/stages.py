"""The four stages of the monthly run. Each reads the output of the previous stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stockcast.cluster import cached, checkpoint
from stockcast.operators import (
    backtest,
    cleaning,
    items,
    outlook,
    profile,
    scoring,
    seasonality,
)
from stockcast.operators.inventory import annual_demand, plan_inventory
from stockcast.operators.panel import (
    demand_series,
    pack_series,
    unpack_series,
    with_calendar_parts,
)
from stockcast.operators.pricing import attach_prices
from stockcast.operators.relational import exclude_items
from stockcast.plans import outputs
from stockcast.plans.outputs import OutputFolder
from stockcast.plans.registry import ItemRegistry
from stockcast.settings import Settings
from stockcast.sources.csv_files import table_name
from stockcast.sources.tables import empty_table
from stockcast.sources.targets import Target

log = logging.getLogger(__name__)


def extract_and_transform(
    workbooks: DataFrame,
    aliases: DataFrame,
    folder: OutputFolder,
    settings: Settings = Settings(),
) -> None:
    """Parse workbooks into sales lines with item ids, and quarantine invalid rows.

    In strict mode, a fatal row fails the run after the quarantine is written, leaving the
    previous run's lines and ids intact.
    """
    # Decoding is expensive, so persist the result once and reuse it downstream.
    folder.write(
        outputs.CHECKED_ROWS,
        cleaning.decode_and_validate_workbooks(workbooks, settings.headings),
    )
    checked_rows = folder.read(outputs.CHECKED_ROWS)
    folder.write(outputs.QUARANTINE, cleaning.rejected_rows(checked_rows))
    if settings.strict:
        cleaning.fail_on_fatal(folder.read(outputs.QUARANTINE))

    lines = cleaning.clean_lines(checked_rows)
    stats = items.canonicalize_description_stats(
        items.description_stats(lines), aliases
    )
    mapping = (
        _stable_item_ids(stats, folder)
        if settings.keep_ids
        else items.assign_item_ids(stats)
    )
    folder.write(outputs.LINES, items.attach_item_ids(lines, aliases, mapping))
    folder.write_all(
        {
            outputs.MAPPING: lambda: mapping,
            outputs.LINES_CSV: lambda: folder.read(outputs.LINES),
        }
    )


def descriptive_analysis(
    lines: DataFrame,
    excluded_items: DataFrame,
    folder: OutputFolder,
    settings: Settings = Settings(),
) -> None:
    """Profile demand for all items, and write the monthly panel of the items to forecast."""
    test_start = settings.calendar.test_start
    with cached(demand_series(lines, settings.calendar)) as series:
        panel = unpack_series(series)
        zero_shares = profile.zero_demand_share(panel)
        if settings.exclude_above_zero_pct is not None:
            sparse_items = profile.sparse_items(
                zero_shares, settings.exclude_above_zero_pct
            )
            excluded_items = excluded_items.select("item").union(sparse_items)
        folder.write_all(
            {
                outputs.VOLATILITY: lambda: profile.volatility_shift(panel, test_start),
                outputs.SPARSITY: lambda: profile.rank_by_sparsity(zero_shares),
                outputs.PARETO: lambda: profile.pareto(zero_shares),
                outputs.DEMAND_HISTORY: lambda: profile.demand_history(
                    panel, excluded_items, test_start
                ),
                outputs.SEASONAL_COMPONENT: lambda: seasonality.seasonal_component(
                    panel
                ),
                outputs.MONTH_OF_YEAR_MEAN: lambda: seasonality.month_of_year_interval(
                    series
                ),
                outputs.PANEL: lambda: with_calendar_parts(
                    exclude_items(panel, excluded_items)
                ),
            }
        )


def predictive_analysis(
    price_exceptions: DataFrame, folder: OutputFolder, settings: Settings = Settings()
) -> None:
    """Backtest three models on the saved panel, forecast the plan year, and build the inventory plan."""
    calendar = settings.calendar
    panel = folder.read(outputs.PANEL)
    priced_series = attach_prices(
        pack_series(panel, calendar), price_exceptions, calendar
    ).drop("amounts")
    # Model fitting is expensive, so checkpoint the predictions and derive every report from them.
    predictions = checkpoint(
        backtest.published_predictions(
            priced_series, settings.in_sample, store=checkpoint
        )
    )
    forecasts = predictions.selectExpr(
        "item",
        "first_month",
        "pieces || actuals AS pieces",
        "next_year AS forecast",
        "unit_price",
    )
    horizon = outlook.forecast_horizon(forecasts)
    forecast_spec = outputs.forecast_report(calendar)
    plan_spec = outputs.plan_report(calendar)
    folder.write_all(
        {
            outputs.BACKTEST_REPORT: lambda: scoring.pivot_backtest(predictions),
            outputs.METRICS_REPORT: lambda: scoring.pivot_metrics(predictions),
            outputs.BACKTEST_HISTORY: lambda: backtest.stack_backtest(
                panel, predictions
            ),
            outputs.DEMAND_OUTLOOK: lambda: outlook.union_history_and_forecast(
                panel, horizon
            ),
            forecast_spec: lambda: outlook.pivot_forecast(
                forecasts, calendar.plan_months
            ),
            plan_spec: lambda: plan_inventory(
                annual_demand(forecasts), settings.policy
            ),
        }
    )


def load_to_database(
    folder: OutputFolder, target: Target, settings: Settings = Settings()
) -> None:
    """Overwrite the five dashboard tables with the CSV reports.

    The target stages all five before swapping them in, so a missing or malformed report changes no table.
    """
    tables = {
        table_name(folder.path_of(report)): folder.read(report)
        for report in outputs.published_outputs(settings.calendar)
    }
    target.publish_tables(folder.spark, tables)
    log.info("Published %s", ", ".join(tables))


def _stable_item_ids(description_stats: DataFrame, folder: OutputFolder) -> DataFrame:
    """Register new items and return the ids from all runs in this folder, including inactive items."""
    registry = ItemRegistry(
        f"{folder.path}/registry", empty_table(folder.spark, outputs.MAPPING.schema)
    )
    registry.add(description_stats, "run")
    return registry.read()
