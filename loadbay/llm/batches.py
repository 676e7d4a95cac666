"""Running vectorised Python on columns, in slices small enough to bound a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadbay.functions.columns import column, columns
from loadbay.llm import flat

SLICE_SIZE = 1 << 20


def sanitize_text(name: str) -> Column:
    """The column `name` as valid UTF-8, with null as the empty text."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Runs of whole rows with about `size` bytes of text or list elements each, or one longer row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = flat.lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    return (
        slice(*ends) for ends in pairwise(flat.run_offsets(starts // size).tolist())
    )


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns. It stands in a generator, which no later filter computes again."""
    holder = "_" + max(rows.columns, key=len)
    held = rows.withColumn(holder, F.explode(F.array(record)))
    names = held.schema[holder].dataType.names
    return held.withColumns({name: column(holder)[name] for name in names}).drop(holder)


def with_arrow_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    fields: str,
    compute: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns `fields`, which `compute` makes of Arrow arrays of `inputs`. The first input is a text.

    Only the inputs go to Python. The results of a whole Arrow batch are held at once, so they should be small.
    """
    record = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(record))

    def compute_slice(given: pa.StructArray) -> pa.StructArray:
        results = zip(compute(*given.flatten()), arrow_fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(made, field.type) for made, field in results], fields=arrow_fields
        )

    @F.arrow_udf(record)
    def compute_batch(given: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice(given[part]) for part in iter_slices(given.field(0))]
        )

    named = [value.alias(f"input_{position}") for position, value in enumerate(inputs)]
    return with_struct_fields(rows, compute_batch(F.struct(*named)))


def with_streamed_arrow_columns(
    rows: DataFrame,
    source: Column,
    fields: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add columns that are as large as their `source`. Each slice leaves Python as soon as it is computed."""
    added = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(added))
    others = rows.drop(*added.names).schema

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch[0]):
                given, *passed = batch[part].columns
                made = [
                    array.cast(field.type)
                    for array, field in zip(compute(given), arrow_fields, strict=True)
                ]
                yield pa.record_batch(passed + made, others.names + added.names)

    given_first = rows.select(source, *columns(others.names))
    # `mapInArrow` can't take columns whose names need quoting.
    by_position = given_first.toDF(
        *(f"input_{position}" for position in range(len(others) + 1))
    )
    return by_position.mapInArrow(compute_batches, StructType([*others, *added]))
