"""Column expressions that split file contents into lines, CSV records and fields.

These cover cases that Spark's CSV reader can't handle directly: file contents stored in a column, and
files whose columns must be resolved by name or whose fields must be counted.

Within a quoted field, `escape` precedes each quote or escape character. If it is not set, quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_text(content: Column, encoding: str = "UTF-8") -> Column:
    """Decode bytes to a string. For UTF-8, strip the byte-order mark and replace invalid bytes with U+FFFD."""
    if encoding.upper().replace("-", "") != "UTF8":
        return F.decode(content, encoding)
    text = content.cast("string")
    return F.make_valid_utf8(
        F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    )


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) == ""


def _escape_regex_char(char: str) -> str:
    return rf"\x{{{ord(char):x}}}"


def _quoted_text_pattern(quote: str, escape: str | None) -> str:
    quote_re = _escape_regex_char(quote)
    if escape in (None, quote):
        return f"(?:[^{quote_re}]++|{quote_re}{quote_re})*+"
    return rf"(?:[^{quote_re}{_escape_regex_char(escape)}]++|{_escape_regex_char(escape)}[\s\S]?+)*+"


def _field_pattern(separator: str, quote: str = '"', escape: str | None = None) -> str:
    """Build a regex for one field: an optional quoted section, then everything up to a separator or line ending."""
    quoted_re = f"{_escape_regex_char(quote)}{_quoted_text_pattern(quote, escape)}{_escape_regex_char(quote)}?"
    return rf"(?:{quoted_re})?+(?:[^{_escape_regex_char(separator)}\r\n]++|\r(?!\n))*+"


def _drop_blanks_and_comments(records: Column, comment: str | None) -> Column:
    return F.filter(
        records,
        lambda record: ~(
            is_blank(record) | (record.startswith(comment) if comment else False)
        ),
    )


def split_lines(text: Column, comment: str | None = None) -> Column:
    """Split `text` on LF or CRLF, dropping blank lines and lines that start with `comment`."""
    return _drop_blanks_and_comments(F.split(text, r"\r?\n"), comment)


def split_records(
    text: Column,
    separator: str = ",",
    quote: str = '"',
    escape: str | None = None,
    comment: str | None = None,
) -> Column:
    """Split `text` into CSV records like `split_lines`, but preserve line breaks inside quoted fields."""
    field_re = _field_pattern(separator, quote, escape)
    comment_re = rf"{_escape_regex_char(comment)}[^\n]*+|" if comment else ""
    record_re = rf"({comment_re}{field_re}(?:{_escape_regex_char(separator)}{field_re})*+)(?:\r?\n|\z)"
    return _drop_blanks_and_comments(
        F.regexp_extract_all(text, F.lit(record_re)), comment
    )


def first_record(text: Column, separator: str = ",") -> Column:
    """Return the first record of `text` without parsing the rest, or null if there is none."""
    field_re = _field_pattern(separator)
    record = F.regexp_extract(
        text,
        rf"\A(?:[ \t\r]*+(?:\n|\z))*+({field_re}(?:{_escape_regex_char(separator)}{field_re})*+)",
        1,
    )
    return F.nullif(record, F.lit(""))


def split_fields(
    record: Column, separator: str = ",", quote: str = '"', escape: str | None = None
) -> Column:
    """Split a record into unquoted fields, without trimming whitespace."""
    quote_re = _escape_regex_char(quote)
    escape_re = _escape_regex_char(escape or quote)

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(
            field,
            rf"\A{quote_re}({_quoted_text_pattern(quote, escape)}){quote_re}?",
            "$1",
        )
        unescaped = F.regexp_replace(
            inner, f"{escape_re}([{quote_re}{escape_re}])", "$1"
        )
        return F.when(field.startswith(quote), unescaped).otherwise(field)

    pattern = F.lit(
        f"{_escape_regex_char(separator)}({_field_pattern(separator, quote, escape)})"
    )
    quote_aware_split = F.transform(
        F.regexp_extract_all(F.concat(F.lit(separator), record), pattern), unquote
    )
    # Splitting on a single escaped character uses the JVM's fast path, which skips regex matching.
    simple_split = F.split(
        record, separator if separator.isalnum() else "\\" + separator
    )
    return F.when(record.contains(quote), quote_aware_split).otherwise(simple_split)
