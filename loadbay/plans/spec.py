"""Load spec definition: a source, raw and processed tables, and the processing steps between them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from difflib import get_close_matches
from typing import Any
from urllib.parse import urlsplit

import yaml
from pyspark.sql import DataFrame

from loadbay.errors import SpecError, WriteError
from loadbay.functions.columns import normalize_column_list
from loadbay.operators.merge import Upsert
from loadbay.operators.rules import Validation
from loadbay.operators.steps import Step
from loadbay.sources.settings import Source, is_enabled
from loadbay.tables import KeyBuckets, Table, Warehouse, writes
from loadbay.tables.merging import merge

SOURCE_TYPES = ("file", "database", "api", "stream")
WRITE_MODES = ("overwrite", "append", "merge", "ignore", "error", "errorifexists")
LOAD_ID = "load_id"

_PROCESSING_KEYS = ("expected_schema", "transformations", "validations", "on_violation")


@dataclass(frozen=True)
class LoadSpec:
    """A parsed load spec. Only the top-level structure is validated here; each stage validates its own section."""

    source: Source = field(repr=False)
    raw: Mapping[str, Any]
    processed: Mapping[str, Any]
    expected_schema: Mapping[str, str] = field(default_factory=dict)
    transformations: Sequence[Step] = ()
    validations: Sequence[Validation] = ()
    on_violation: str = "reject"

    def __post_init__(self) -> None:
        for section in ("source", "raw", "processed"):
            if not isinstance(getattr(self, section), Mapping):
                raise SpecError(f"the spec has no {section} section")
        if self.source.get("type") not in SOURCE_TYPES:
            raise SpecError(
                f"the source type {self.source.get('type')} isn't one of {', '.join(SOURCE_TYPES)}"
            )
        if self.on_violation not in ("reject", "quarantine"):
            raise SpecError(
                f"on_violation is reject or quarantine, not {self.on_violation}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> LoadSpec:
        processing = (
            (config.get("processing") or {}) if isinstance(config, Mapping) else None
        )
        if not isinstance(processing, Mapping):
            raise SpecError("a spec and its processing section must be mappings")
        # Reject misplaced or misspelled keys, which would silently disable transformations or validations.
        known_keys = ["processing", *_PROCESSING_KEYS]
        similar_keys = (
            key
            for key in map(str, config)
            if get_close_matches(key, known_keys, cutoff=0.8)
        )
        invalid_keys = set(similar_keys) - {"processing", "processed"} | set(
            map(str, processing)
        ) - set(_PROCESSING_KEYS)
        if invalid_keys:
            raise SpecError(
                f"{', '.join(sorted(invalid_keys))}: processing takes only {', '.join(_PROCESSING_KEYS)}"
            )
        processing_kwargs = {
            key: processing[key] for key in _PROCESSING_KEYS if processing.get(key)
        }
        return cls(
            config.get("source"),
            config.get("raw"),
            config.get("processed"),
            **processing_kwargs,
        )

    @classmethod
    def from_yaml(cls, text: str) -> LoadSpec:
        try:
            config = yaml.safe_load(text)
        except (yaml.YAMLError, ValueError) as error:
            # Suppress the parser's message because it quotes the input, which may contain an encryption key.
            mark = getattr(error, "problem_mark", None)
            raise SpecError(
                "the spec isn't valid YAML"
                + (f" near line {mark.line + 1}" if mark else "")
            ) from None
        return cls.from_mapping(config)

    @property
    def is_stream(self) -> bool:
        return self.source["type"] == "stream"

    @property
    def is_incremental(self) -> bool:
        return is_enabled(self.source.get("incremental"))

    @property
    def tracks_progress(self) -> bool:
        """Whether each run loads only new data, making it safe and useful to rerun an unchanged spec."""
        return (
            self.is_stream
            or self.is_incremental
            or bool(self.source.get("changed_column"))
        )

    @property
    def merges(self) -> bool:
        return str(self.processed.get("mode")).lower() == "merge"

    def digest(self) -> str:
        """Return a SHA-256 hash of the spec for change detection."""
        return hashlib.sha256(
            json.dumps(asdict(self), default=str).encode()
        ).hexdigest()

    def reading_from(self, base_dir: str) -> LoadSpec:
        """Return this spec with its source path, if relative, resolved against `base_dir`."""
        path = self.source.get("path")
        if (
            not isinstance(path, str)
            or not path
            or path.startswith("/")
            or urlsplit(path).scheme
        ):
            return self
        return replace(
            self, source={**self.source, "path": f"{base_dir.rstrip('/')}/{path}"}
        )


@dataclass(frozen=True)
class Target:
    """The target table and write settings from a spec's `raw` or `processed` section."""

    name: str
    table: Table
    mode: str
    upsert: Upsert
    evolve: bool

    @classmethod
    def from_section(cls, warehouse: Warehouse, section: Mapping[str, Any]) -> Target:
        name = table_name(section)
        mode = str(section.get("mode")).lower()
        upsert = Upsert(
            normalize_column_list(section.get("merge_keys")),
            normalize_column_list(section.get("newer_by")),
            section.get("action_column"),
        )
        if not name:
            raise WriteError("the section has no table_name")
        if mode not in WRITE_MODES:
            raise WriteError(
                f"the mode of {name} isn't one of {', '.join(WRITE_MODES)}"
            )
        if mode == "merge" and not upsert.keys:
            raise WriteError(f"merging into {name} needs merge_keys")
        partition_columns = normalize_column_list(section.get("partition_by"))
        if (
            table_format := str(section.get("format", warehouse.table_format)).lower()
        ) == "parquet":
            load_column = (
                section.get("load_column", LOAD_ID) if mode == "append" else None
            )
            num_buckets = int(section.get("key_buckets") or 0) if mode == "merge" else 0
            table = warehouse.table(
                name,
                partition_columns,
                load_column,
                KeyBuckets(upsert.keys, num_buckets) if num_buckets else None,
            )
        else:
            table = warehouse.connector_table(name, table_format, partition_columns)
        return cls(name, table, mode, upsert, bool(section.get("evolve_schema")))

    def write(
        self,
        df: DataFrame,
        load_id: int | None = None,
        clustered_by: Collection[str] = (),
        receipt: str | None = None,
    ) -> bool:
        """Write `df` using the target's write mode. Return False if the mode is `ignore` and the table exists."""
        if self.mode == "overwrite":
            writes.overwrite(
                self.table, df, evolve=self.evolve, clustered_by=clustered_by
            )
        elif self.mode == "append":
            writes.append(
                self.table, df, load_id, evolve=self.evolve, clustered_by=clustered_by
            )
        elif self.mode == "merge":
            merge(self.table, df, self.upsert, evolve=self.evolve, receipt=receipt)
        else:
            return writes.create(
                self.table,
                df,
                ignore_existing=self.mode == "ignore",
                clustered_by=clustered_by,
            )
        return True


def table_name(section: Mapping[str, Any]) -> str:
    """Return the section's `table_name` or `target_table`, or an empty string if neither is set."""
    return str(section.get("table_name") or section.get("target_table") or "")
