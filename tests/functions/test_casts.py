from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from loadbay.functions import casts
from tests.helpers import assert_rows

CASES = {
    "double": {
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        "NaN": nan,
        " -Infinity ": -inf,
        **dict.fromkeys(
            [
                "",
                "1d",
                "0x1p3",
                "inf",
                "1,5",
                "$5",
                "1.2.3",
                "1e999",
                "１",
                "1\n2",
                None,
            ]
        ),
    },
    "int": {
        "004": 4,
        " -7 ": -7,
        "+2147483647": 2147483647,
        "0" * 30 + "1": 1,
        **dict.fromkeys(["1.9", "1.", "2147483648", "1e2", "-", "٣", "\x011"]),
    },
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1.5e3 ": Decimal("1500.00"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(["9999999999.995", "1e999999999", "NaN", "1,00"]),
    },
    "boolean": {
        " TRUE ": True,
        "y": True,
        "0": False,
        "No": False,
        "maybe": None,
        "": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-2-9": date(2024, 2, 9),
        "2023-02-29": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("target", CASES)
def test_unparseable_text_becomes_null(frame, configure, target, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = frame("text string", *zip(CASES[target]))
    assert_rows(
        df.select("text", casts.parse_text(F.col("text"), target)),
        CASES[target].items(),
    )


def test_pattern_restricts_accepted_formats(frame):
    cases = {
        "2026-03-08": datetime(2026, 3, 8),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                "2026-3-8",
                "2026-02-30",
                "2026-03-08 24:00:00",
                "2026-03-08 10:00",
                "2026-03-08\n",
            ]
        ),
    }
    parsed = casts.parse_text(
        F.col("text"), "timestamp_ntz", casts.DATE_OR_TIMESTAMP_PATTERN
    )
    assert_rows(frame("text string", *zip(cases)).select("text", parsed), cases.items())
