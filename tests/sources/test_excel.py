from datetime import date, datetime

import pytest

from loadbay.errors import SourceError
from loadbay.sources.registry import parse_files
from loadbay.sources.rejects import get_read_errors, get_valid_rows
from tests.helpers import assert_rows, text_cell, value_cell, build_workbook

HEADER = [
    text_cell(f"{letter}1", name)
    for letter, name in zip("ABCD", ["code", "day", "amount", "ok"])
]
PLAN_SHEET = {
    1: HEADER,
    2: [
        value_cell("A2", 0, 't="s"'),
        value_cell("B2", 46082.5, 's="1"'),
        value_cell("C2", 2, 's="3"'),
        value_cell("D2", 1, 't="b"'),
    ],
    4: ['<c r="A4" s="1"/>'],
    7: [
        value_cell("B7", 46083, 's="2"'),
        '<c r="C7"><f>1/4</f><v>0.25</v></c>',
        value_cell("D7", "#N/A", 't="e"'),
    ],
}
RICH_TEXT = "<si><r><t>00</t></r><r><t>7_x000D_\n</t></r><rPh><t>sound</t></rPh></si>"


@pytest.fixture
def read(frame):
    def read_workbooks(files, schema=None, **options):
        source = {
            "format": "excel",
            "schema": schema,
            "options": options,
            "row_column": "row",
        }
        return parse_files(frame("path string, content binary", *files.items()), source)

    return read_workbooks


def test_infers_schema_from_first_sheet(read):
    valid_df = get_valid_rows(
        read(
            {
                "a.xlsx": build_workbook(
                    {"plan": PLAN_SHEET, "other": {1: HEADER}}, RICH_TEXT
                )
            }
        )
    )
    assert (
        valid_df.schema.simpleString()
        == "struct<row:int,code:string,day:timestamp_ntz,amount:double,ok:boolean>"
    )
    expected = [
        (2, "007\r\n", datetime(2026, 3, 1, 12), 2.0, True),
        (7, None, datetime(2026, 3, 2), 0.25, None),
    ]
    assert_rows(valid_df, expected)


def test_supports_1904_date_system(read):
    workbook = build_workbook(
        {"plan": {1: HEADER, 2: [value_cell("B2", 1, 's="1"')]}},
        properties='<workbookPr date1904="1"/>',
    )
    assert_rows(
        get_valid_rows(read({"a.xlsx": workbook}, "day date")), [(2, date(1904, 1, 2))]
    )


def test_reads_named_sheet_with_skiprows_usecols_and_nrows(read):
    sheet = {
        1: [text_cell("A1", "title")],
        3: [text_cell("A3", "line"), text_cell("B3", "n"), text_cell("C3", "n")],
        4: [value_cell("A4", 1)],
        5: [text_cell("B5", "12"), value_cell("C5", 5)],
        6: [value_cell("B6", 12)],
        7: [value_cell("B7", 13)],
    }
    valid_workbook = build_workbook({"plan": {}, "extra": sheet})
    # The "cut" workbook is intentionally truncated.
    files = {
        "good": valid_workbook,
        "cut": valid_workbook[:300],
        "without": build_workbook({"Extra": sheet}),
    }
    df = read(
        files,
        "n double, `n.1` int, line int",
        sheet_name="extra",
        skiprows=2,
        usecols="B:C",
        nrows=3,
    )
    assert_rows(get_valid_rows(df), [(5, None, 5, None), (6, 12.0, None, None)])
    assert_rows(get_read_errors(df).select("path"), zip(["cut", "without"]))


def test_headerless_sheet_uses_provided_column_names(read):
    df = read(
        {"a.xlsx": build_workbook({"plan": {1: HEADER}})},
        header=None,
        usecols=[1, 3],
        names=["x", "y"],
    )
    assert_rows(get_valid_rows(df).select("row", "x", "y"), [(1, "day", "ok")])


def test_unknown_option_raises_source_error(read):
    with pytest.raises(SourceError, match="sheetname"):
        read({}, sheetname="plan")
