"""Exceptions raised during a load. Each identifies the stage that failed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError


class LoadError(Exception):
    """Base class of every error this library raises."""

    stage: str | None = None


class SpecError(LoadError, ValueError):
    """The load spec or session configuration is invalid."""

    stage = "config"


class SourceError(LoadError):
    """The source couldn't be read, or its rows couldn't be landed."""

    stage = "source"


class SecretError(SourceError):
    """A credential or key couldn't be resolved."""


class ValidationError(LoadError):
    """The batch violates a data quality rule, or a rule can't be evaluated."""

    stage = "validation"


class SchemaError(ValidationError):
    """Required columns are missing or have the wrong data types."""

    stage = "schema"


class TransformError(ValidationError):
    """A rename, cast or expression step is unknown or can't be applied to the DataFrame."""

    stage = "transform"


class WriteError(LoadError):
    """A table write failed or was rejected."""

    stage = "write"


class TableExistsError(WriteError):
    """The table to be created already exists."""


class SchemaDriftError(WriteError):
    """The incoming data is incompatible with the target table's schema."""


class MergeConflictError(WriteError):
    """Multiple source rows match the same target row, making the merge ambiguous."""


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, without the query plan or JVM stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


@contextmanager
def reported_as(error_type: type[LoadError], action: str) -> Iterator[None]:
    """Wrap exceptions from the block in `error_type`, prefixed with `action`, unless they already have that type."""
    try:
        yield
    except error_type:
        raise
    except Exception as error:
        raise error_type(f"{action}: {summarize_error(error)}") from error
