"""Column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lowercased; empty without `://`."""
    return lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def path_of(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty without `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(host, r"^.*@|\.?:\d*$|\.$", "")
