import pytest

from stockcast.cli import main
from stockcast.settings import Calendar, Settings, SmoothingWeights
from stockcast.sources.csv_files import scan_csv
from stockcast.streaming.sales import LatestPricesJob
from tests.support.builders import HEADER, make_df, make_sale, workbook

SETTINGS = """
[calendar]
first_year = 2022
last_year = 2024

[policy]
lead_days = 10
safety_days = 0
"""


@pytest.fixture
def ledgers(tmp_path) -> str:
    dates = [
        f"{month}/1/{year}" for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    sales = [[date, "SOAP", "1", None, "41", "82"] for date in dates]
    (tmp_path / "ledgers").mkdir()
    (tmp_path / "ledgers" / "shop.xlsx").write_bytes(workbook([HEADER, *sales]))
    return str(tmp_path / "ledgers")


def test_refresh_applies_settings_file(spark, ledgers, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(SETTINGS)
    main(
        [
            "refresh",
            ledgers,
            str(tmp_path / "out"),
            "--database=shop",
            f"--settings={settings_path}",
        ]
    )
    plan = spark.table("shop.EOQ_ROP_2025_annual").first()
    assert (plan.pieces, plan.unit_price, plan.rop) == (492, 2, 20)


def test_refresh_reads_csv_lookups_and_writes_confidence_intervals(
    spark, ledgers, tmp_path
):
    (tmp_path / "item_aliases.csv").write_text(
        'spelling,canonical\nSOAP,"SOAP, MILD"\n'
    )
    (tmp_path / "excluded_items.csv").write_text("item,note\nS-1,\n")
    main(
        [
            "refresh",
            ledgers,
            str(tmp_path / "out"),
            "--database=listed",
            f"--lists={tmp_path}",
        ]
    )
    assert spark.table("listed.item_id_mapping").collect() == [("S-1", "SOAP, MILD")]
    assert spark.table("listed.EOQ_ROP_2021_annual").isEmpty()
    assert (
        spark.read.parquet(f"{tmp_path}/out/month_of_year_mean")
        .filter("low <= high")
        .count()
        == 12
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/chart_points").filter("sparse").count()
        == 85
    )


def test_ingest_is_idempotent(spark, ledgers, tmp_path):
    for _ in range(2):
        main(["ingest", ledgers, str(tmp_path / "out")])
    assert spark.read.parquet(f"{tmp_path}/out/lines/*").count() == 36


def test_follow_updates_latest_prices(spark, tmp_path):
    lines_path = str(tmp_path / "lines")
    output_path = str(tmp_path / "out")
    make_df(
        spark, [make_sale("S-1", "2020-03-09", 4, 10)], "ledger_lines"
    ).write.parquet(lines_path)
    main(["follow", "prices", lines_path, output_path])
    assert LatestPricesJob(spark, output_path).read().first().unit_price == 2.5


def test_query_writes_csv_output(spark, odd_tables, tmp_path):
    path = str(tmp_path / "pareto.csv")
    main(["query", "revenue_pareto", odd_tables, "--output", path])
    assert scan_csv(spark, path).filter("rank = 1").first().item == "curve"


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["revenue_pareto"].startswith("All items ranked by revenue")


def test_rejects_invalid_settings():
    with pytest.raises(TypeError, match="lead_time"):
        Settings.from_mapping({"policy": {"lead_time": 3}})
    with pytest.raises(ValueError, match="ends before"):
        Calendar(2020, 2016)
    with pytest.raises(ValueError, match="between 0 and 1"):
        SmoothingWeights(alpha=30)
