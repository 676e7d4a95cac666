"""A single load: land the source, validate its schema, transform it, apply data quality rules, and publish it."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import (
    LoadError,
    SchemaError,
    SourceError,
    TransformError,
    WriteError,
    reported_as,
)
from loadbay.folders import ManagedDirectory, staged
from loadbay.functions.columns import column, columns
from loadbay.operators.rules import (
    get_custom_conditions,
    mark_rule_violations,
    require_rules,
)
from loadbay.operators.schemas import require_schema
from loadbay.operators.steps import apply_steps, get_step_expressions, is_deterministic
from loadbay.plans.landing import land
from loadbay.plans.spec import LOAD_ID, LoadSpec, Target, table_name
from loadbay.sources import Secrets, read_source
from loadbay.sources.rejects import (
    get_valid_rows,
    fail_on_read_errors,
    quarantine_read_errors,
)
from loadbay.stamps import next_timestamp
from loadbay.streaming.batches import (
    get_default_checkpoint,
    consolidate_earlier_batches,
    process_batches,
)
from loadbay.tables import Table, Warehouse, writes
from loadbay.tables.receipts import find_existing_receipts

logger = logging.getLogger(__name__)


class Load:
    """Runs a spec against a warehouse. `run` executes all stages; `land` and `publish` are its two phases."""

    def __init__(
        self, warehouse: Warehouse, spec: LoadSpec, secrets: Secrets | None = None
    ) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self._secrets = secrets or Secrets()
        self._copies: list[ManagedDirectory] = []

    @cached_property
    def raw(self) -> Target:
        return Target.from_section(self.warehouse, self.spec.raw)

    @cached_property
    def processed(self) -> Target:
        return Target.from_section(self.warehouse, self.spec.processed)

    @cached_property
    def rejects(self) -> Table:
        """The table of unreadable records, used when the source sets `on_read_error: set_aside`."""
        return self.warehouse.table(f"{self.raw.name}_rejects", load_column=LOAD_ID)

    @cached_property
    def quarantine(self) -> Table:
        """The table of invalid rows, with their `original` values and `reasons`, used by `on_violation: quarantine`."""
        return self.warehouse.table(
            f"{self.processed.name}_quarantine", load_column=LOAD_ID
        )

    def run(
        self, load_id: int | None = None, ingestion_date: date | None = None
    ) -> None:
        """Load the source, or raise the `LoadError` of the stage that failed.

        Reuse the `load_id` for an idempotent retry: it replaces the rows appended by the previous attempt and
        skips a merge that already committed. The defaults are a new ID and today's date in UTC.
        For a streaming source, each micro-batch runs as a separate load.
        """
        source_df = self.read()
        if not source_df.isStreaming:
            self.ingest(
                source_df,
                next_timestamp() if load_id is None else load_id,
                ingestion_date,
            )
            return

        def ingest_batch(batch_df: DataFrame, batch_load_id: int) -> None:
            self.ingest(batch_df, batch_load_id, ingestion_date)
            consolidate_earlier_batches(
                batch_load_id,
                self.raw.table,
                self.processed.table,
                self.rejects,
                self.quarantine,
            )

        with reported_as(LoadError, "the stream failed"):
            checkpoint = self.spec.source.get("checkpoint") or get_default_checkpoint(
                self.raw.table
            )
            process_batches(
                source_df, ingest_batch, checkpoint, self.spec.source.get("interval")
            )

    def ingest(
        self, df: DataFrame, load_id: int, ingestion_date: date | None = None
    ) -> None:
        """Land and publish rows already read from the source. They remain in the raw table even if rejected."""
        if not self.is_merged(load_id):
            self.publish(self.land(df, load_id, ingestion_date), load_id)
        logger.info("load %s is published in %s", load_id, self.processed.table.name)

    def receipt(self, load_id: int) -> str:
        """Return the idempotency key that the processed table records when this load and spec are merged."""
        return f"{load_id}@{self.spec.digest()[:8]}"

    def is_merged(self, load_id: int) -> bool:
        """Return whether a previous attempt already merged this load into the processed table."""
        name = table_name(self.spec.processed)
        return bool(
            name
            and self.spec.merges
            and find_existing_receipts(
                self.warehouse.table(name), [self.receipt(load_id)]
            )
        )

    def read(self, only_files: Sequence[str] = ()) -> DataFrame:
        """Read the source. With `changed_column`, return only rows above its high-water mark in the processed table."""
        df = read_source(
            self.warehouse.spark,
            {**self.spec.source, "only_files": only_files},
            self._secrets,
        )
        if (
            not self.spec.source.get("changed_column")
            or not self.processed.table.exists()
        ):
            return df
        with reported_as(SourceError, "the changed rows can't be told"):
            changed_col = column(self.spec.source["changed_column"])
            max_df = self.processed.table.read().select(
                F.max(changed_col).alias("mark")
            )
            # Use a literal rather than a subquery so the filter is pushed down to the database or file scan.
            high_water_mark = max_df.select(F.col("mark").cast("string")).first()[0]
            return (
                df
                if high_water_mark is None
                else df.filter(
                    changed_col > F.lit(high_water_mark).cast(max_df.schema[0].dataType)
                )
            )

    def land(
        self, df: DataFrame, load_id: int, ingestion_date: date | None = None
    ) -> DataFrame:
        """Write `df` to the raw table and return the stored rows that have no read errors."""
        with self._secrets.kept_out_of_errors(), reported_as(
            SourceError, "the source can't be landed"
        ):
            raw_df = land(
                df,
                self.raw,
                load_id,
                ingestion_date or datetime.now(UTC).date(),
                self._keep,
            )
            if self.spec.source.get("on_read_error") == "set_aside":
                return quarantine_read_errors(raw_df, self.rejects, load_id)
            return fail_on_read_errors(raw_df)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Validate the schema and apply the steps. Only a `running` step triggers a job, to detect skewed keys."""
        with reported_as(SchemaError, "the expected schema can't be checked"):
            require_schema(raw_df.schema, self.spec.expected_schema)
        with reported_as(TransformError, "the transformations can't be applied"):
            return apply_steps(raw_df, self.spec.transformations)

    def transformed(self, raw_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Wrap `transform` in a context manager that ensures validation and the write read the same rows."""
        is_read_twice = self.spec.validations or self.spec.merges
        df = self.transform(raw_df)
        return _materialize_if_nondeterministic(
            df, get_step_expressions(self.spec.transformations) if is_read_twice else []
        )

    def expressions(self) -> list[str]:
        """Return the SQL expressions in the spec's steps and rules."""
        with reported_as(TransformError, "the steps and rules can't be read"):
            return get_step_expressions(
                self.spec.transformations
            ) + get_custom_conditions(self.spec.validations)

    def publish(self, raw_df: DataFrame, load_id: int) -> None:
        """Transform and validate raw rows, and write them to the processed table if they pass."""
        if self.spec.on_violation == "quarantine":
            self._publish_good_rows(raw_df, load_id)
        else:
            with self.transformed(raw_df) as transformed_df:
                require_rules(transformed_df, self.spec.validations)
                self._write_processed(transformed_df, load_id)
        while self._copies:
            self._copies.pop().remove()

    def published(self) -> DataFrame:
        """Read the processed table. If it doesn't exist, return an empty DataFrame with the load's output schema."""
        if self.processed.table.exists():
            return self.processed.table.read()
        return self.transform(
            self.warehouse.spark.createDataFrame([], get_valid_rows(self.read()).schema)
        )

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in a temporary directory that is removed once the load is published."""
        self._copies.append(ManagedDirectory.new(self.warehouse.spark, "load"))
        return self._copies[-1].store(df)

    def _publish_good_rows(self, raw_df: DataFrame, load_id: int) -> None:
        df = self.transform(
            raw_df.withColumn("_original", F.struct(*columns(raw_df.columns)))
        )
        flagged_df = mark_rule_violations(df, self.spec.validations, self._keep)
        is_invalid = F.size("reasons") > 0
        with _materialize_if_nondeterministic(
            flagged_df, self.expressions()
        ) as flagged_df:
            with reported_as(WriteError, "the quarantine table can't be written"):
                invalid_df = flagged_df.filter(is_invalid).withColumnRenamed(
                    "_original", "original"
                )
                writes.append(
                    self.quarantine, self.quarantine.rebalanced(invalid_df), load_id
                )
            self._write_processed(
                flagged_df.filter(~is_invalid).drop("_original", "reasons"), load_id
            )

    def _write_processed(self, df: DataFrame, load_id: int) -> None:
        with reported_as(WriteError, "the processed table can't be written"):
            self.processed.write(
                df, load_id, self.raw.table.partition_columns, self.receipt(load_id)
            )


@contextmanager
def _materialize_if_nondeterministic(
    df: DataFrame, expressions: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the transformed `df`, materializing it first if `expressions` may be nondeterministic.

    Steps are evaluated lazily, so a failure on a bad value surfaces in a later stage's job. When such a job
    fails, the steps are rerun in isolation to attribute the error to the correct stage.
    """
    with ExitStack() as stack:
        if not is_deterministic(df.sparkSession, expressions):
            with reported_as(TransformError, "the transformations failed"):
                df = stack.enter_context(staged(df))
        try:
            yield df
        except LoadError as error:
            if not isinstance(error.__cause__, AnalysisException | None):
                with reported_as(TransformError, "the transformations failed"):
                    df.write.format("noop").mode("append").save()
            raise
