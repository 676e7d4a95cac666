import csv
import io

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.functions.csv_text import (
    decode_text,
    first_record,
    split_fields,
    split_records,
)

fields = st.text(alphabet='ab,;|"\\\r\n é📦', max_size=6)
tables = st.lists(st.lists(fields, min_size=2, max_size=4), max_size=4)


def parse_texts(frame, texts, separator=","):
    records = F.transform(
        split_records(F.col("text"), separator),
        lambda record: split_fields(record, separator),
    )
    return [
        row[0] for row in frame("text string", *zip(texts)).select(records).collect()
    ]


@given(st.lists(tables, min_size=30, max_size=40), st.sampled_from(",;|"))
def test_csv_round_trip(frame, files, separator):
    texts = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerows(records)
        texts.append(buffer.getvalue())
    assert parse_texts(frame, texts, separator) == files


def test_quotes_are_literal_unless_at_field_start(frame):
    assert parse_texts(frame, ['5" nail,x\n\n"a"b,"open\nend']) == [
        [['5" nail', "x"], ["ab", "open\nend"]]
    ]


def test_long_quoted_field_is_not_truncated(frame):
    assert parse_texts(frame, ['1,"' + 'x""\n' * 100_000 + '"']) == [
        [["1", 'x"\n' * 100_000]]
    ]


def test_first_record_skips_bom_and_blank_lines(frame):
    df = frame(
        "content binary",
        (b'\xef\xbb\xbf\r\n"a\nb",c\r\nd',),
        (b"",),
        (b"\n",),
        (b"\xffx",),
    )
    result = df.select(first_record(decode_text(F.col("content")))).collect()
    assert [row[0] for row in result] == [
        '"a\nb",c',
        None,
        None,
        "\N{REPLACEMENT CHARACTER}x",
    ]
