"""Helpers for reading and validating the settings in a spec's `source` section."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql.types import StructType

from loadbay.errors import SourceError

Source = Mapping[str, Any]

# Format-independent options that control which files in a directory are read.
LISTING_OPTIONS = {
    "pathglobfilter",
    "recursivefilelookup",
    "modifiedbefore",
    "modifiedafter",
}
LISTING_OPTIONS |= {
    "maxfileage",
    "maxfilespertrigger",
    "maxbytespertrigger",
    "latestfirst",
}


def require_settings(settings: Mapping[str, Any], *names: str) -> None:
    """Raise `SourceError` unless all of `names` are set."""
    if missing := [name for name in names if settings.get(name) in (None, "")]:
        raise SourceError(f"the source lacks {', '.join(missing)}")


def options(source: Source) -> dict[str, Any]:
    return dict(source.get("options") or {})


def option(source: Source, name: str, default: Any = None) -> Any:
    """Return a reader option. Names are case-insensitive, as in Spark."""
    return {key.lower(): value for key, value in options(source).items()}.get(
        name.lower(), default
    )


def reject_unknown_options(source: Source, *allowed: str) -> None:
    """Raise `SourceError` for options outside `allowed` and `LISTING_OPTIONS`, so they aren't silently ignored."""
    known = LISTING_OPTIONS | {name.lower() for name in allowed}
    if unknown := [name for name in options(source) if name.lower() not in known]:
        raise SourceError(f"this source takes no option {', '.join(unknown)}")


def is_enabled(value: Any) -> bool:
    return str(value).lower() == "true"


def parse_declared_schema(source: Source) -> StructType | None:
    """Parse the source's `schema` DDL string, such as `id bigint, name string`. Return None if it is unset."""
    return StructType.fromDDL(source["schema"]) if source.get("schema") else None
