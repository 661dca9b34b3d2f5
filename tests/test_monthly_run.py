"""End-to-end tests for the monthly run. All ledgers, corrupt files and credentials are synthetic."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pytest import approx

from stockcast.operators.cleaning import LedgerError
from stockcast.plans import outputs, stages
from stockcast.plans.dashboard import item_overview, table_totals
from stockcast.plans.journal import RunJournal
from stockcast.plans.outputs import OutputFolder
from stockcast.plans.refresh import run_refresh
from stockcast.queries import accuracy, forecasts, runs
from stockcast.queries.planning_sql import LATEST_UNIT_PRICE
from stockcast.settings import Calendar, Settings, StockPolicy
from stockcast.sources.planner_lists import PlannerLists
from stockcast.sources.tables import read_table
from stockcast.sources.targets import JdbcTarget, scratch_target
from stockcast.sources.workbooks import read_workbooks
from tests.support.builders import (
    HEADER,
    SERIES_BY_PATTERN,
    month_from_offset,
    make_sale,
    make_monthly_sales,
    workbook,
    write_tables,
)
from tests.support.by_hand import group_monthly_values
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    read_csv_rows,
    result_of,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.workbook_lines import workbook_lines

PLAN = outputs.plan_report(Calendar())


class DiskFull(OutputFolder):
    """Simulates a full disk in the third stage, after that stage's other outputs are written."""

    def write(self, output, df):
        if output == PLAN:
            raise OSError("no space left")
        super().write(output, df)


class MonthlyRunWorkspace:
    """The input ledger folder, output folder and database target for a test's monthly runs."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.ledgers = base_dir / "ledgers"
        self.output = base_dir / "output"
        self.folder = OutputFolder(spark, str(self.output))
        self.target = scratch_target(spark)
        self.ledgers.mkdir()
        self.file("a.xlsx", "SOAP", SERIES_BY_PATTERN["constant"])
        self.file("b.xlsx", 'BRUSH, "SOFT"', SERIES_BY_PATTERN["seasonal"])

    def file(self, name: str, description: str, monthly_pieces: list) -> None:
        rows = (
            [
                str(month_from_offset(t)),
                description,
                "12 PCS",
                None,
                str(pieces),
                str(pieces * 10),
            ]
            for t, pieces in enumerate(monthly_pieces)
        )
        (self.ledgers / name).write_bytes(workbook([HEADER, *rows]))

    def run(self, settings=Settings(), folder_type=OutputFolder) -> None:
        folder = folder_type(self.spark, str(self.output))
        lists = PlannerLists.read(self.spark, None)
        run_refresh(str(self.ledgers), folder, self.target, lists, settings)

    def overview(self, calendar=Calendar()) -> dict:
        return index_by_key(
            collect_rows(item_overview(self.spark, self.target, calendar)), "item"
        )

    def attempts(self) -> dict:
        return dict(
            RunJournal(self.spark, str(self.output)).finished_stages().collect()
        )


@pytest.fixture
def office(spark, tmp_path) -> MonthlyRunWorkspace:
    return MonthlyRunWorkspace(spark, tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> MonthlyRunWorkspace:
    workspace = MonthlyRunWorkspace(spark, tmp_path_factory.mktemp("finished"))
    workspace.run()
    return workspace


def test_regular_demand_produces_expected_plan(finished):
    soap, brush = (finished.overview()[item] for item in ("S-1", "S-2"))
    assert list(soap.values()) == [
        "S-1",
        "SOAP",
        60,
        123_000,
        2460,
        10,
        2460,
        1420.28,
        315,
    ]
    assert (brush["pieces"], brush["eoq"], brush["rop"]) == (2772, 1600.41, 346.5)
    assert len(list(finished.output.glob("*.csv"))) == 9


def test_restart_skips_completed_stages_and_matches_uninterrupted_run(office, finished):
    with pytest.raises(OSError, match="no space"):
        office.run(folder_type=DiskFull)
    assert not office.spark.catalog.databaseExists(office.target.database)
    panel_files = set((office.output / outputs.PANEL.name).iterdir())

    office.run()
    assert set((office.output / outputs.PANEL.name).iterdir()) == panel_files
    assert office.overview() == finished.overview()
    assert office.attempts() == {
        "extract_and_transform": 1,
        "descriptive_analysis": 1,
        "predictive_analysis": 2,
        "load_to_database": 2,
    }


def test_restart_reruns_all_stages_when_ledgers_change(office):
    with pytest.raises(OSError, match="no space"):
        office.run(folder_type=DiskFull)
    office.file("c.xlsx", "COMB", [1])
    office.run()
    assert set(office.attempts().values()) == {1}
    assert office.overview()["S-3"]["description"] == "COMB"


def test_next_run_reflects_ledger_and_settings_changes(office):
    office.run()
    (office.ledgers / "a.xlsx").unlink()
    office.file("b.xlsx", "BRUSH", [41] * 48)
    office.file("c.xlsx", "COMB", [3] * 15)
    calendar = Calendar(2017, 2019)
    office.run(
        Settings(
            calendar,
            policy=StockPolicy(lead_days=7, safety_days=0),
            exclude_above_zero_pct=75,
        )
    )
    overview = office.overview(calendar)
    brush = overview.pop("S-1")
    comb = overview.pop("S-2")
    assert not overview and (comb["description"], comb["lines"], comb["pieces"]) == (
        "COMB",
        15,
        None,
    )
    assert (brush["lines"], brush["actual_2019"], brush["pieces"], brush["rop"]) == (
        48,
        492,
        492,
        14,
    )


@pytest.mark.parametrize(
    ("keep_ids", "soap", "comb"), [(False, "S-2", "S-1"), (True, "S-1", "S-3")]
)
def test_keep_ids_preserves_ids_when_new_file_sorts_first(
    spark, office, keep_ids, soap, comb
):
    aliases_df = PlannerLists.read(spark, None).aliases

    def extract_item_ids() -> dict:
        workbooks_df = read_workbooks(spark, str(office.ledgers))
        stages.extract_and_transform(
            workbooks_df, aliases_df, office.folder, Settings(keep_ids=keep_ids)
        )
        return dict(
            office.folder.read(outputs.LINES).select("description", "item").collect()
        )

    extract_item_ids()
    office.file("0.xlsx", "COMB", [1])
    (office.ledgers / "b.xlsx").unlink()
    assert extract_item_ids() == {"SOAP": soap, "COMB": comb}


def test_strict_mode_fails_on_malformed_row(office):
    (office.ledgers / "c.xlsx").write_bytes(
        workbook([HEADER, ["2020-02-30", "MOP", "1", "1", "1", "5"]])
    )
    with pytest.raises(LedgerError, match=r"c\.xlsx, row 2: bad_date '2020-02-30'"):
        office.run(Settings(strict=True))
    assert (
        office.attempts() == {} and office.folder.read(outputs.QUARANTINE).count() == 1
    )


@pytest.mark.parametrize(
    "plan_file",
    [
        pytest.param(None, id="missing"),
        pytest.param("item,quantity\nS-1,5\n", id="other header"),
        pytest.param("{header}\nS-1,many,,,,,,,\n", id="word for a number"),
        pytest.param("{header}\nS-1,5\n", id="cut off"),
    ],
)
def test_invalid_report_leaves_tables_unchanged(spark, finished, tmp_path, plan_file):
    folder = OutputFolder(spark, str(tmp_path))
    for report in outputs.published_outputs(Calendar())[:-1]:
        folder.write(report, finished.folder.read(report).limit(1))
    if plan_file:
        header = ",".join(finished.folder.read(PLAN).columns)
        (tmp_path / PLAN.name).write_text(plan_file.format(header=header))
    with pytest.raises(Exception, match="missing|FAILED_READ_FILE"):
        stages.load_to_database(folder, finished.target)
    assert finished.target.read(spark, "clean_df").count() == 120


def test_every_xlsx_file_is_ingested_or_quarantined(office):
    with pytest.raises(OSError, match="no space"):
        office.run(folder_type=DiskFull)
    office.file("_north.xlsx", "MOP", [1])
    office.file(".south.xlsx", "COMB", [1])
    office.file("upload.xlsx.part", "PAIL", [1])
    (office.ledgers / "zero.xlsx").touch()
    office.run()
    assert {row["description"] for row in office.overview().values()} == {
        "SOAP",
        'BRUSH, "SOFT"',
        "MOP",
        "COMB",
    }
    quarantine_df = office.folder.read(outputs.QUARANTINE)
    assert quarantine_df.select("source_file", "reason").collect() == [
        ("zero.xlsx", "unreadable")
    ]
    with pytest.raises(LedgerError, match="zero.xlsx"):
        office.run(Settings(strict=True))


def test_chart_points_match_run_outputs(finished):
    points = index_by_key(
        collect_rows(finished.folder.read(outputs.CHART_POINTS)),
        "chart",
        "item",
        "series",
        "position",
    )
    assert len(points) == 2 * 253 and not any(
        point["sparse"] for point in points.values()
    )
    expected = {
        ("history", "S-2", "actual", 1): (70, None),
        ("pareto", "S-2", "actual", 2): (100, None),
        ("season", "S-2", "actual", 7): (30, None),
        ("month_bars", "S-1", "actual", 12): (205, None),
        ("backtest", "S-1", "linear_trend", 49): (None, 205),
        ("backtest", "S-2", "actual", 60): (198, None),
        ("outlook", "S-2", "forecast", 61): (None, 190),
    }
    for key, values in expected.items():
        bounds = (205, 205) if key[0] == "month_bars" else (None, None)
        assert [
            points[key][name] for name in ("value", "forecast", "low", "high")
        ] == approx(values + bounds)


def test_jdbc_load_overwrites_tables_and_preserves_types(spark, finished):
    target = JdbcTarget(
        "jdbc:derby:memory:dashboard;create=true", {"password": "made-up"}, 1
    )
    for _ in range(2):
        stages.load_to_database(finished.folder, target)
    assert_same_rows(
        collect_rows(table_totals(spark, target)),
        collect_rows(table_totals(spark, finished.target)),
    )
    first_row = target.read(spark, "clean_df").orderBy("sold_at", "amount").first()
    assert first_row == (
        datetime(2016, 1, 1),
        'BRUSH, "SOFT"',
        12,
        None,
        70,
        Decimal(700),
        "S-2",
    )
    assert "made-up" not in repr(target)


def test_ranked_reports_are_written_in_rank_order(spark, odd_tables, tmp_path):
    lines_df, excluded_df = (
        read_table(spark, odd_tables, name)
        for name in ("ledger_lines", "excluded_items")
    )
    stages.descriptive_analysis(
        lines_df, excluded_df, OutputFolder(spark, str(tmp_path))
    )
    for report in (outputs.VOLATILITY, outputs.SPARSITY, outputs.PARETO):
        ranks = [int(row["rank"]) for row in read_csv_rows(tmp_path / report.name)]
        assert ranks == list(range(1, lines_df.select("item").distinct().count() + 1))


def test_predictive_stage_matches_individual_queries(spark, tables):
    plan = index_by_key(collect_rows(runs.predictive_analysis(spark, tables)), "item")
    forecast = group_monthly_values(
        result_of(forecasts.holt_winters_forecast, spark, tables), "pieces"
    )
    metrics = index_by_key(
        result_of(accuracy.model_metrics_report, spark, tables), "item"
    )
    prices = index_by_key(fetch_sql_rows(LATEST_UNIT_PRICE, tables), "item")
    assert plan.keys() == forecast.keys()
    for item, row in plan.items():
        assert (row["pieces"], row["unit_price"]) == (
            sum(forecast[item]),
            prices[item]["unit_price"],
        )
        assert row["rop"] == approx(round(row["pieces"] / 246) * 31.5)
        assert all(
            row[name] == metrics[item][name] for name in row if name.endswith("_mad")
        )


def test_extreme_demand_does_not_affect_other_items(spark, tmp_path):
    extreme_sales = [
        make_sale("absurd", month_from_offset(t), 1e200 * (t % 7), 1) for t in range(60)
    ]
    tables = write_tables(
        tmp_path,
        ledger_lines=[
            *extreme_sales,
            *make_monthly_sales("steady", SERIES_BY_PATTERN["constant"]),
        ],
    )
    plan = index_by_key(collect_rows(runs.predictive_analysis(spark, tables)), "item")
    assert plan["absurd"]["pieces"] is None
    assert (plan["steady"]["pieces"], plan["steady"]["eoq"]) == (2460, 1420.28)


def test_full_refresh_matches_individual_stages(spark, tables, tmp_path):
    lines = workbook_lines(spark, tables)
    lists = {
        name: fetch_sql_rows(f"FROM {name}", tables)
        for name in ("excluded_items", "price_exceptions")
    }
    extracted_tables = write_tables(tmp_path, ledger_lines=lines, **lists)
    plans = index_by_key(
        collect_rows(runs.predictive_analysis(spark, extracted_tables)), "item"
    )
    lines_by_item = defaultdict(list)
    for line in lines:
        lines_by_item[line["item"]].append(line)

    def summarize_item(item: str, item_lines: list[dict]) -> dict:
        pieces_sold = sum(
            line["pieces"] or 0.0 for line in item_lines if line["sold_at"].year == 2020
        )
        return {
            "item": item,
            "description": item_lines[0]["description"],
            "lines": len(item_lines),
            "amount": sum(line["amount"] for line in item_lines),
            "actual_2020": pieces_sold if item in plans else None,
        } | {
            name: plans.get(item, {}).get(name)
            for name in ("unit_price", "pieces", "eoq", "rop")
        }

    expected = [
        summarize_item(item, item_lines) for item, item_lines in lines_by_item.items()
    ]
    assert_same_rows(collect_rows(runs.full_refresh(spark, tables)), expected)
