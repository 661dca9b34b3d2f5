"""Tests for reading planner lists from CSV. All entries and malformed files are synthetic."""

import pytest

from stockcast.operators.list_review import review_entries
from stockcast.sources.planner_lists import PlannerLists
from tests.support.builders import make_df


def test_entries_are_read_verbatim_and_validated(spark, tmp_path):
    aliases_csv = (
        'spelling,canonical\nA,B\nA,B\nA,C\nD,D\n,\nE,""\n" x\\","two\n""lines"""\n'
    )
    (tmp_path / "item_aliases.csv").write_text(aliases_csv)
    spreadsheet_csv = (
        "\ufeffitem,price_year\r\nS-1,2019\r\nS-1,2020\r\ns-1,2019\r\nS-1,\r\n"
    )
    (tmp_path / "price_exceptions.csv").write_bytes(spreadsheet_csv.encode())
    reviewed_df = review_entries(
        PlannerLists.read(spark, str(tmp_path)),
        make_df(spark, [("S-1", None)], "item_registry"),
    )
    assert set(reviewed_df.collect()) == {
        ("item_aliases", "A", "B", 2, "ok"),
        ("item_aliases", "A", "C", 1, "overruled"),
        ("item_aliases", "D", "D", 1, "self_alias"),
        ("item_aliases", None, None, 1, "incomplete"),
        ("item_aliases", "E", None, 1, "incomplete"),
        ("item_aliases", " x\\", 'two\n"lines"', 1, "ok"),
        ("price_exceptions", "S-1", "2019", 1, "ok"),
        ("price_exceptions", "S-1", "2020", 1, "idle_year"),
        ("price_exceptions", "s-1", "2019", 1, "unknown_item"),
        ("price_exceptions", "S-1", None, 1, "incomplete"),
    }


@pytest.mark.parametrize(
    "content",
    [
        "price_year,item\n",
        "item,price_year\nS-1,soon\n",
        "item,price_year\nS-1,2019,x\n",
    ],
)
def test_malformed_list_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "price_exceptions.csv").write_text(content)
    with pytest.raises(ValueError, match="price_exceptions.csv"):
        PlannerLists.read(spark, str(tmp_path))


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PlannerLists.read(spark, str(tmp_path / "lsits"))
