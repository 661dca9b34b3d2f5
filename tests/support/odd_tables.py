"""Small synthetic input tables that cover edge cases."""

from datetime import datetime
from pathlib import Path

from tests.support.builders import (
    HEADER,
    SERIES_BY_PATTERN,
    make_sale,
    make_monthly_sales,
    workbook,
    write_tables,
)

EDGE_CASE_TEXTS = [
    'COMMA, "QUOTE"',
    "BACKSLASH\\",
    '\\"',
    '"',
    '""',
    "TWO\nLINES",
    "WINDOWS\r\nLINES",
    "LONE\rRETURN",
    "ENDS IN RETURN\r",
    "  PADDED\t ",
    " ",
    "#HASH",
    "NULL",
    "CRÈME",
    "CRE\u0300ME",
    "\U0001f33f",
    "Ａ",
    "LONG " * 400,
]

_DATES = [
    "2020-02-29",
    "2019-02-29",
    "2018-11-04 00:30:00",
    "2020-01-05 24:00:00",
    "2020-01-05 23:59:60",
    "2020-01-05T10:00:00",
    "2020-01-05 10:00",
    "2020-1-5",
    "2020-01-05\n",
    " 2020-01-05",
    "1/5/2020",
    "01/05/2020",
    "13/5/2020",
    "1/5/20",
    "0000-01-01",
    "٢٠٢٠-01-05",
    "",
    None,
]
_PACKS = [
    "24X6",
    "BOX/8",
    "007pc",
    "0",
    "999999999",
    "0000000012",
    "٣ X 4",
    "A\n5",
    "PC",
    None,
]
_NUMBERS = [
    "0",
    "-0",
    "-3.5",
    "0.125",
    "0.135",
    "-2.675",
    "0.00500000000000000000000000000000000000001",
    "0.00500000000000000000000000000000000000000",
    "739.8000000000001",
    "999999999999.995",
    "1000000000000",
    "1e3",
    "+5",
    "5.",
    ".5",
    "1,200",
    "5\n",
    " 5",
    "NaN",
    "two",
    "",
    None,
]


def _make_row(
    date="2020-01-05",
    name="SOAP BAR",
    pack="12 PCS",
    cases="2",
    pieces=None,
    amount="240",
):
    return [date, name, pack, cases, pieces, amount, "GROCERY"]


_NAMES = [
    "SOAP BR",
    "soap bar",
    "SOAP BAR ",
    "SAOP BAR",
    "BRUSH",
    "BRSH",
    "X",
    None,
    *EDGE_CASE_TEXTS,
]

SHEETS = {
    "values.xlsx": dict(
        enumerate(
            [
                HEADER,
                *(_make_row(date=text) for text in _DATES),
                *(_make_row(date="2015-06-01", pack=text) for text in _PACKS),
                *(_make_row(date="2015-06-02", cases=text) for text in _NUMBERS),
                *(_make_row(date="2015-06-03", pieces=text) for text in _NUMBERS),
                *(_make_row(date="2015-06-04", amount=text) for text in _NUMBERS),
                HEADER,
                [None, "TOTAL", None, None, None, "458"],
                ["2020-01-05"],
            ],
            1,
        )
    ),
    "Names (copy) [1].xlsx": {
        1: ["A TITLE"],
        12: [None, "", *HEADER],
        **{
            20 + 2 * n: [None, "note", *_make_row(name=name)]
            for n, name in enumerate(_NAMES)
        },
    },
    "_añadido 100%+1:2.xlsx": {
        2: HEADER,
        3: _make_row(name="COMB"),
        4: _make_row(name="COMB"),
    },
    "doubled.xlsx": {
        3: ["DEPARTMENT", "ITEM DESCRIPTION", *HEADER, *HEADER],
        4: HEADER,
        5: ["a", "b", *_make_row(date="3/2/2019", name="MOP"), *_make_row()],
    },
    "too low.xlsx": {13: HEADER, 14: _make_row()},
    "misspelled.xlsx": {
        1: ["Date", *HEADER[1:]],
        2: ["DATE ", *HEADER[1:]],
        3: _make_row(),
    },
    "early anchor.xlsx": {1: ["DATE", "2020-01-31"], 2: HEADER, 3: _make_row()},
    "no department.xlsx": {1: HEADER[:-1], 2: _make_row()},
    "narrow.xlsx": {
        1: ["DATE", "ITEM DESCRIPTION", "AMT", "DEPARTMENT"],
        2: _make_row(),
    },
    "just wide enough.xlsx": {
        1: ["DATE", "CS", "PC", "AMT", "DEPARTMENT", "ITEM DESCRIPTION"],
        2: ["2020-03-01", "1", None, "18", "HOME", "COMB", "6 PCS"],
    },
    "far apart.xlsx": {1: HEADER, 20_000: _make_row(name="MOP")},
    "header only.xlsx": {1: HEADER},
}


def _make_workbooks() -> list[tuple]:
    files = {name: workbook(rows) for name, rows in SHEETS.items()}
    files["twin.xlsx"] = files["doubled.xlsx"]
    files["empty sheet.xlsx"] = workbook([])
    files["cut off.xlsx"] = files["values.xlsx"][:900]
    files["~$lock.xlsx"] = b"\x06office"
    return [
        (name, datetime(2016 + n % 6, 3, 1 + n), content)
        for n, (name, content) in enumerate(files.items())
    ]


def _lines() -> list[dict]:
    duplicate_line = make_sale("S-1", "2020-05-05", 6, 60, cases=0.5)
    shared_lines = [
        make_sale("S-2", f"2019-03-0{day}", None, day) for day in range(1, 5)
    ]
    return [
        *(
            line
            for item, pieces in SERIES_BY_PATTERN.items()
            for line in make_monthly_sales(item, pieces)
        ),
        duplicate_line,
        duplicate_line,
        make_sale(
            "S-1",
            "2020-06-30 23:59:59.999999",
            5,
            55,
            received_at="2020-07-01 06:00:00",
        ),
        make_sale(
            "S-1",
            "2020-06-01 00:00:00.000120",
            4,
            44,
            received_at="2020-07-01 06:00:00.000001",
        ),
        make_sale("S-1", "2020-11-03", 8, 96, cases=1),
        make_sale("S-1", "2020-11-20", -8, -90, received_at="2021-04-01 06:00:00"),
        make_sale("S-1", "2020-12-01", None, 30),
        make_sale("S-1", "2018-11-04 00:30:00", 0, 5, cases=2),
        make_sale("S-1", "2021-02-28", 11, 121),
        make_sale("s-1", "2016-01-01", 1, 1, received_at="2020-09-09"),
        make_sale(
            "S-10", "2015-12-31 23:59:59", 3, 9, received_at="2015-12-31 23:59:59"
        ),
        make_sale("S-11", "2021-01-01", 3, 9),
        make_sale("free", "2020-12-31", 500, 0),
        make_sale("refund", "2020-10-01", 400, -4000),
        *(
            make_sale("S-3", "2017-07-07", 1.5, "0.05", description=t)
            for t in [*EDGE_CASE_TEXTS, "", None]
        ),
        *(line | {"source_file": "a original"} for line in shared_lines[:2]),
        *(line | {"source_file": "b original"} for line in shared_lines[1:]),
        *(
            line | {"source_file": "copy", "received_at": datetime(2019, 6, 1)}
            for line in shared_lines
        ),
        shared_lines[0]
        | {"source_file": "half copy", "received_at": datetime(2019, 6, 1)},
        make_sale("S-2", "2019-03-09", 2, 9, source_file="half copy"),
        make_sale("S-2", "2019-04-09", 0.0, 9, source_file="zero"),
        make_sale("S-2", "2019-04-09", -0.0, 9, source_file="zero with a sign"),
        make_sale("S-2", "2019-04-09", None, 9, cases=0.0, source_file="zero cases"),
        make_sale("vanishes", "2020-02-02", 5, 50, source_file="withdrawn"),
        make_sale("same", "2020-02-02", 5, 50, source_file="sent again"),
        make_sale("repriced", "2020-02-02", 500, 50, source_file="edited"),
    ]


def _make_revisions() -> list[tuple]:
    updated_line = make_sale("repriced", "2020-02-02", 500, 75)
    new_line = make_sale("newcomer", "2015-01-01", 1, 2)
    incomplete_lines = [
        updated_line | {name: None} for name in ("item", "sold_at", "amount")
    ]
    return [
        (9, "edited", datetime(2020, 3, 1), [make_sale("loser", "2020-02-02", 1, 1)]),
        (2, "edited", datetime(2020, 4, 1), []),
        (3, "edited", datetime(2020, 4, 1), [updated_line, None, *incomplete_lines]),
        (4, "withdrawn", datetime(2016, 1, 1), []),
        (
            5,
            "sent again",
            datetime(2020, 4, 1),
            [make_sale("same", "2020-02-20", 5, 50)],
        ),
        (
            6,
            "new file",
            datetime(2020, 4, 1),
            [new_line, new_line | {"pieces": None, "row_idx": None}],
        ),
        (7, "never there", datetime(2020, 4, 1), []),
    ]


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(
        folder,
        ledger_workbooks=_make_workbooks(),
        ledger_cells=[
            (name, *row) for name, rows in SHEETS.items() for row in rows.items()
        ][::-1],
        ledger_lines=_lines(),
        ledger_revisions=_make_revisions(),
        item_registry=[
            ("S-2", "SOAP BAR"),
            ("S-10", "SOAP BAR"),
            ("S-0041", None),
            ("S-5", None),
            ("S-6", "crÈme"),
            ("S-7", "LONG " * 399 + "LUNG"),
            ("S-8", "\U0001f33f\U0001f33fxx"),
            ("S-" + "9" * 19, "NEVER SOLD"),
            ("s-900", "brush"),
            ("S-800\n", "MOPS"),
        ],
        item_aliases=[
            ("SOAP BR", "SOAP BAR"),
            ("SOAP BR", "SOAP BAR"),
            ("SOAP BR", "SOAP BARS"),
            ("BRSH", "BRUSH"),
            ("BRUSH", "HAIR BRUSH"),
            ("X", "X"),
            ("X", "Y"),
            ("COMB", None),
            (None, "UNNAMED"),
            ("Ａ", "\U0001f33f"),
            ("Ａ", "Ｂ"),
            ("into loop", "loop a"),
            ("loop a", "loop b"),
            ("loop b", "loop a"),
            *((f"chain {n}", f"chain {n + 1}") for n in range(9)),
        ],
        excluded_items=[
            ("S-10", None),
            ("S-10", "again"),
            ("curve", "sells well"),
            ("S-1 ", "mistyped"),
            (None, "no id"),
        ],
        price_exceptions=[
            ("S-3", 2017),
            ("S-3", 2017),
            ("S-3", 2016),
            ("S-1", 2021),
            ("S-11", 2021),
            ("s-1", None),
            (None, 2019),
        ],
        planning_policies=[
            (1, "standard", 261, 15, 0.3, 0.05, None, 30.0, 1.5),
            (2, "flat fee", 261, 15, 0.25, 0.05, 850.5, 7.0, 0.0),
            (3, "free storage", 261, 15, 0.0, 0.05, 0.0, 30.0, 1.5),
            (4, "never open", 15, 15, 0.3, 0.05, None, 30.0, 1.5),
            (-5, "upside down", 10, 15, -0.3, 0.05, None, 30.0, 1.5),
        ],
    )


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder)
