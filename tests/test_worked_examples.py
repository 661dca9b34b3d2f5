"""Test reports on small inputs against hand-calculated expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from stockcast.queries import accuracy, catalog, forecasts, planning, profiles, sales
from tests.support.builders import (
    HEADER,
    SERIES_BY_PATTERN,
    SEASONAL_PATTERN,
    month_from_offset,
    make_sale,
    make_monthly_sales,
    workbook,
    write_tables,
)
from tests.support.compare import assert_same_rows, index_by_key, collect_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, lines=(), **other_tables) -> list[dict]:
        return collect_rows(
            query(
                spark, write_tables(tmp_path, ledger_lines=list(lines), **other_tables)
            )
        )

    return run_report


def make_sales_for_patterns(*patterns: str) -> list[dict]:
    return [
        line
        for pattern in patterns
        for line in make_monthly_sales(pattern, SERIES_BY_PATTERN[pattern])
    ]


def assert_rows(actual: list[dict], expected: list[tuple]) -> None:
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in expected]
    )


def to_money(amount: int) -> Decimal:
    return Decimal(f"{amount}.00")


def test_volatility_shift(report):
    # The sample standard deviation is sqrt(1200 / 11) for 12 values split evenly between 0 and 20.
    # For a linear series with step 2, it is 28 over 48 values and 2 * sqrt(13) over 12 values.
    rows = report(
        profiles.volatility_shift,
        make_sales_for_patterns("half zero", "constant", "line"),
    )
    assert_rows(
        rows,
        [
            ("half zero", 0.0, 10.44, 1),
            ("constant", 0.0, 0.0, 2),
            ("line", 28.0, 7.21, 3),
        ],
    )


def test_zero_demand_share_counts_net_zero_months_but_not_tiny_quantities(report):
    net_zero_lines = [
        make_sale("cancelled", "2020-01-01", pieces, 1) for pieces in (0.1, 0.2, -0.3)
    ]
    rows = report(
        profiles.zero_demand_share,
        [
            *net_zero_lines,
            make_sale("tiny", "2020-01-01", 1e-10, 1),
            *make_sales_for_patterns("stops"),
        ],
    )
    assert_rows(
        rows,
        [("cancelled", 60, 100.0, 1), ("tiny", 59, 98.33, 2), ("stops", 12, 20.0, 3)],
    )


def test_latest_unit_price_includes_tiny_quantities(report):
    rows = report(
        planning.latest_unit_price, [make_sale("tiny", "2020-02-09", 1e-10, 1)]
    )
    assert_rows(rows, [("tiny", date(2020, 2, 1), 1e10)])


def test_monthly_panel_sums_max_amounts_without_overflow(report):
    rows = report(
        sales.monthly_panel,
        [make_sale("S-1", "2016-01-01", 1, "9999999999999999.99")] * 10,
    )
    assert index_by_key(rows, "year_month")[month_from_offset(0)]["amount"] == Decimal(
        "99999999999999999.90"
    )


def test_sparse_list_review(report):
    lines = [
        *make_monthly_sales("listed", [1] * 6),
        *make_monthly_sales("unlisted", [1] * 12),
        *make_monthly_sales("at the limit", [1] * 15),
    ]
    excluded_items = [
        ("listed", None),
        ("stops", None),
        ("stops", "again"),
        ("s-9", None),
        (None, None),
    ]
    assert_rows(
        report(
            profiles.sparse_list_review,
            lines + make_sales_for_patterns("stops"),
            excluded_items=excluded_items,
        ),
        [
            ("listed", "keep", 90.0, to_money(60)),
            ("unlisted", "add", 80.0, to_money(120)),
            ("stops", "remove", 20.0, to_money(4800)),
            ("s-9", "unknown", None, None),
        ],
    )


def test_decomposes_linear_trend_with_yearly_seasonality(report):
    trend = [100.0 + 2 * t if 6 <= t < 54 else None for t in range(60)]
    assert_rows(
        report(profiles.centered_trend, make_sales_for_patterns("seasonal")),
        [
            (
                "seasonal",
                month_from_offset(t),
                float(y),
                trend[t],
                trend[t] and float(SEASONAL_PATTERN[t % 12]),
            )
            for t, y in enumerate(SERIES_BY_PATTERN["seasonal"])
        ],
    )
    seasonal_indices = [
        ("seasonal", month, float(index))
        for month, index in enumerate(SEASONAL_PATTERN, 1)
    ]
    assert_rows(
        report(profiles.seasonal_component, make_sales_for_patterns("seasonal")),
        seasonal_indices,
    )


def test_abc_xyz_classes(report):
    # The sample standard deviation of two alternating values is half their difference times sqrt(60 / 59).
    lines = [
        *make_monthly_sales("top", [80] * 60),
        *make_monthly_sales("middle", [6, 24] * 30),
        *make_monthly_sales("tail", [0, 10] * 30),
    ]
    bessel_correction = (60 / 59) ** 0.5
    assert_rows(
        report(profiles.abc_xyz_classes, lines),
        [
            ("top", to_money(48_000), 0.0, "A", "X"),
            ("middle", to_money(9_000), 0.6 * bessel_correction, "B", "Y"),
            ("tail", to_money(3_000), bessel_correction, "C", "Z"),
        ],
    )


def test_resampling_and_temporal_split_use_item_date_range(report):
    lines = [
        make_sale("S-1", "2015-12-31", 2, 1),
        make_sale("S-1", "2015-12-01", 3, 1),
        make_sale("S-1", "2016-02-10", None, 1),
    ]
    assert_rows(
        report(sales.resample_monthly, lines),
        [
            ("S-1", date(2015, 12, 31), 5.0),
            ("S-1", date(2016, 1, 31), 0.0),
            ("S-1", date(2016, 2, 29), 0.0),
        ],
    )
    observed = [(-1, "train", 1, 5.0), (0, "train", 2, 0.0), (1, "test", 1, 0.0)]
    future = [(1 + step, "future", step, None) for step in range(1, 13)]
    expected = [("S-1", month_from_offset(t), *rest) for t, *rest in observed + future]
    assert_rows(report(accuracy.temporal_split, lines), expected)


def test_forecast_from_first_sale(report):
    lines = [
        *make_monthly_sales("launched", [0] * 36 + [9] * 24),
        *make_sales_for_patterns("23 months", "zero"),
    ]
    outcomes = [
        ("launched", 24, "ok", 9.0),
        ("23 months", 23, "too_short", None),
        ("zero", 0, "no_demand", None),
    ]
    expected = [
        (item, month_from_offset(t), *rest)
        for item, *rest in outcomes
        for t in range(60, 72)
    ]
    assert_rows(report(forecasts.forecast_from_first_sale, lines), expected)


def test_late_ledger_revisions(report):
    lines = [
        make_sale("S-1", "2020-01-10", 4, 40, received_at="2020-02-01 06:00:00"),
        make_sale("S-1", "2020-01-20", 1, 11, received_at="2020-02-01 06:00:01"),
        make_sale("S-1", "2020-01-30", -2, -20, received_at="2020-03-02"),
        make_sale("S-1", "2020-02-03", 9, 90),
    ]
    expected = ("S-1", date(2020, 1, 1), 2, 4.0, 3.0, to_money(40), to_money(31), 30)
    assert_rows(report(sales.late_ledger_revisions, lines), [expected])


def test_quantity_gaps(report):
    quantities = [(None, 1, 5), (0, None, 7), (24, 2, 100), (20, 2, 100)]
    lines = [
        make_sale("S-1", "2020-01-01", pieces, amount, cases=cases)
        for pieces, cases, amount in quantities
    ]
    assert_rows(
        report(sales.quantity_gaps, lines), [("S-1", 4, 1, 1, to_money(12), 1, 4.0)]
    )


def test_overlapping_ledgers(report):
    amounts_by_file = {
        "first": [1, 2, 3],
        "mostly copied": [1, 2, 2, 8],
        "half copied": [3, 9],
    }
    lines = [
        make_sale(
            "S-1",
            "2020-01-01",
            1,
            amount,
            source_file=name,
            received_at=f"2020-02-0{day}",
        )
        for day, (name, amounts) in enumerate(amounts_by_file.items(), 1)
        for amount in amounts
    ]
    assert_rows(
        report(sales.overlapping_ledgers, lines),
        [("mostly copied", 3, 2, to_money(3), "first")],
    )


def test_unpriced_items_and_monthly_prices(report):
    lines = [
        make_sale("old", "2017-03-01", 2, 8),
        make_sale("old", "2018-05-01", 2, 10),
        make_sale("never", "2020-01-01", None, 5),
    ]
    lines += [make_sale("excepted", "2019-01-01", 1, 3)]
    exceptions = {"price_exceptions": [("excepted", 2019)]}
    assert_rows(
        report(planning.unpriced_items, lines, **exceptions),
        [("old", date(2018, 5, 1), 2018, 5.0), ("never", None, None, None)],
    )
    assert_rows(
        report(planning.monthly_unit_prices, lines, **exceptions),
        [
            ("old", date(2017, 3, 1), 4.0, None, False, False),
            ("old", date(2018, 5, 1), 5.0, 25.0, False, False),
            ("excepted", date(2019, 1, 1), 3.0, None, True, True),
        ],
    )


def test_safety_stock_review(report):
    # A single error of 240 in 24 months gives an RMSE of 240 / sqrt(24). Safety stock is
    # 1.99 * RMSE at a 95% service level with a lead time of 30 out of 246 days.
    lines = make_sales_for_patterns("constant") + make_monthly_sales(
        "spike", [205] * 59 + [445]
    )
    rows = index_by_key(report(planning.safety_stock_review, lines), "item")
    assert list(rows["constant"].values())[1:] == approx([0, 15, 0, -15], abs=1e-9)
    assert (rows["spike"]["forecast_rmse"], rows["spike"]["safety_stock"]) == approx(
        (240 / 24**0.5, 97)
    )


def test_in_sample_gap_matches_both_metrics_reports_for_fractional_pieces(report):
    lines = [
        make_sale(f"S-{n}", month_from_offset(t), (n * t**3 % 997) / 1000 + 5, 1)
        for n in range(1, 41)
        for t in range(60)
    ]
    in_sample_metrics = index_by_key(
        report(accuracy.model_metrics_report, lines), "item"
    )
    holdout_metrics = index_by_key(
        report(accuracy.forecast_metrics, lines), "item", "model"
    )
    for row in report(accuracy.in_sample_gap, lines):
        assert (
            row["mad_in_sample"] == in_sample_metrics[row["item"]]["holt_winters_mad"]
        )
        assert row["mad_holdout"] == holdout_metrics[row["item"], "holt_winters"]["mad"]


def test_item_id_drift(report):
    def make_workbook_row(name: str, year: int, *descriptions: str | None) -> tuple:
        rows = [
            ["2020-01-05", description, "6", "1", None, "9"]
            for description in descriptions
        ]
        return name, datetime(year, 1, 1), workbook([HEADER, *rows])

    files = [
        make_workbook_row("a", 2019, "SOAP"),
        make_workbook_row("b", 2019, "MOP"),
        make_workbook_row("c", 2021, None, "SOPE", "PAIL"),
    ]
    files += [
        make_workbook_row("d", 2019, "COMB"),
        make_workbook_row("0", 2018, "GONE"),
    ]
    removals = [("b", datetime(2020, 8, 1))] * 2 + [
        ("0", datetime(2020, 7, 1, 6)),
        ("D", datetime(2019, 5, 1)),
    ]
    lookup_tables = {
        "item_aliases": [("SOPE", "SOAP")],
        "excluded_items": [("S-1", None), ("S-2", None), (None, None)],
    }
    assert_rows(
        report(
            catalog.item_id_drift,
            ledger_workbooks=files,
            workbook_removals=removals,
            **lookup_tables,
        ),
        [
            ("SOAP", "S-1", "S-1", "same", False, None, True, False, False),
            ("MOP", "S-2", None, "dropped", True, None, True, False, True),
            ("COMB", "S-3", "S-4", "renumbered", True, "PAIL", False, False, False),
            (None, None, "S-2", "added", False, None, False, False, False),
            ("PAIL", None, "S-3", "added", False, None, False, False, False),
        ],
    )
