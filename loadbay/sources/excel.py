"""Read one sheet from each Excel workbook, in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.folders import materialize
from loadbay.sources.rejects import ERROR, FILE, get_upstream_error
from loadbay.sources.settings import (
    LISTING_OPTIONS,
    Source,
    parse_declared_schema,
    options,
    reject_unknown_options,
)
from loadbay.sources.shipping import register_module_by_value
from loadbay.sources.xlsx import Cell, column_index, iter_sheet_rows

register_module_by_value(__name__)

_SHEET_ROW_SCHEMA = f"{FILE} string, _row int, _cells map<string,struct<kind:string,text:string>>, {ERROR} string"
_ROWS_PER_BATCH = 10_000

# Map pandas dtype names that Spark interprets differently or doesn't recognize to Spark types.
_DTYPES = {
    "str": "string",
    "object": "string",
    "int": "bigint",
    "int64": "bigint",
    "int32": "int",
    "bool": "boolean",
}
_DTYPES |= {
    "float": "double",
    "float64": "double",
    "float32": "float",
    "datetime64[ns]": "timestamp_ntz",
}


@dataclass(frozen=True)
class SheetOptions:
    """Sheet read options, with the same semantics as the matching `pandas.read_excel` arguments."""

    sheet_name: str | int = 0
    header: int | None = 0
    names: Sequence[str] = ()
    skiprows: int = 0
    usecols: str | Sequence[int | str] | None = None
    nrows: int | None = None
    na_values: str | Sequence[object] = ()
    dtype: str | Mapping[str, str] | None = None

    def null_texts(self) -> list[str]:
        return (
            [self.na_values]
            if isinstance(self.na_values, str)
            else [str(value) for value in self.na_values]
        )

    def typed(self, field: StructField) -> StructField:
        """Apply any `dtype` override to an inferred field. Accepts pandas or Spark type names."""
        type_name = (
            self.dtype.get(field.name)
            if isinstance(self.dtype, Mapping)
            else self.dtype
        )
        return (
            StructField(
                field.name, DataType.fromDDL(_DTYPES.get(type_name.lower(), type_name))
            )
            if type_name
            else field
        )

    def _keeps(self, position: int, name: str) -> bool:
        if not isinstance(self.usecols, str):
            return (
                self.usecols is None or position in self.usecols or name in self.usecols
            )
        column_ranges = (
            range_text.split(":") for range_text in self.usecols.split(",")
        )
        return any(
            column_index(bounds[0]) <= position <= column_index(bounds[-1])
            for bounds in column_ranges
        )

    def column_names(
        self, header: Mapping[int, Cell], num_columns: int
    ) -> dict[int, str]:
        """Map each selected column's position to its name, adding a numeric suffix to duplicate names."""
        selected_columns: dict[int, str] = {}
        for position in range(num_columns):
            default_name = (
                str(position) if self.header is None else f"Unnamed: {position}"
            )
            name = base_name = (
                header[position][1] if position in header else default_name
            )
            suffix = 0
            while name in selected_columns.values():
                suffix += 1
                name = f"{base_name}.{suffix}"
            if self._keeps(position, name):
                selected_columns[position] = name
        return selected_columns | dict(zip(selected_columns, self.names))


def _read_workbook_rows(path: str, content: bytes, layout: SheetOptions) -> list[dict]:
    try:
        rows = dict(iter_sheet_rows(content, layout.sheet_name))
    except Exception as error:
        return [{FILE: path, ERROR: f"the workbook can't be read: {error}"}]
    data_offset = layout.skiprows + (0 if layout.header is None else layout.header + 1)
    header = {} if layout.header is None else rows.get(data_offset, {})
    data_rows = [
        (row_number, cells)
        for row_number, cells in rows.items()
        if row_number > data_offset
    ]
    if layout.nrows is not None:
        data_rows = [
            (row_number, cells)
            for row_number, cells in data_rows
            if row_number <= data_offset + layout.nrows
        ]
    num_columns = 1 + max(
        max(cells, default=-1) for cells in (header, *(cells for _, cells in data_rows))
    )
    names = layout.column_names(header, num_columns)
    return [
        {
            FILE: path,
            "_row": row_number,
            "_cells": [(name, cells.get(position)) for position, name in names.items()],
        }
        for row_number, cells in data_rows
        if not names.keys().isdisjoint(cells)
    ]


def _decode_workbooks(
    batches: Iterator[pa.RecordBatch], layout: SheetOptions, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_row in zip(*batch.columns):
            path, content, error = (value.as_py() for value in file_row)
            rows = (
                [{FILE: path, ERROR: error}]
                if error
                else _read_workbook_rows(path, content, layout)
            )
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    rows[start : start + _ROWS_PER_BATCH], schema
                )


def _infer_schema(rows_df: DataFrame) -> StructType:
    """Infer each column's type from its cells, falling back to string for mixed types."""
    cells_df = rows_df.select(F.posexplode("_cells").alias("position", "name", "cell"))
    cell_type = F.col("cell.kind")
    is_integer = F.when(
        cell_type == "number", F.col("cell.text").try_cast("bigint").isNotNull()
    )
    summary_df = cells_df.groupBy("name").agg(
        F.min("position").alias("position"),
        F.collect_set(cell_type),
        F.bool_and(is_integer),
    )
    schema = StructType()
    for name, _, cell_types, all_integers in sorted(
        summary_df.collect(), key=lambda row: (row.position, row.name)
    ):
        numeric_type = LongType() if all_integers else DoubleType()
        spark_types = {
            ("number",): numeric_type,
            ("date",): TimestampNTZType(),
            ("boolean",): BooleanType(),
        }
        schema.add(name, spark_types.get(tuple(cell_types), StringType()))
    return schema


def _cell_value(field: StructField, null_values: list[str]) -> Column:
    cell = F.col("_cells")[field.name]
    match field.dataType:
        case NumericType():
            type_matches = cell["kind"] == "number"
        case BooleanType():
            type_matches = cell["kind"] == "boolean"
        case DateType() | TimestampType() | TimestampNTZType():
            type_matches = cell["kind"] == "date"
        case _:
            type_matches = F.lit(True)
    return F.when(
        type_matches & ~cell["text"].isin(null_values),
        cell["text"].try_cast(field.dataType),
    ).alias(field.name)


def parse_workbooks(files_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per sheet row with a value in the selected columns. Unreadable workbooks produce a read error.

    Supports the options in `SheetOptions`. Set `row_column` to add a column with the sheet row number.
    With a `schema`, string columns accept any cell; other columns are null unless the cell type matches.
    Without one, column names and types are inferred from all cells in all workbooks.
    """
    reject_unknown_options(source, *(field.name for field in fields(SheetOptions)))
    sheet_kwargs = {
        name.lower(): value
        for name, value in options(source).items()
        if name.lower() not in LISTING_OPTIONS
    }
    row_schema = StructType.fromDDL(_SHEET_ROW_SCHEMA)
    layout = SheetOptions(**sheet_kwargs)
    decode = partial(
        _decode_workbooks, layout=layout, schema=to_arrow_schema(row_schema)
    )
    rows_df = files_df.select(
        FILE, "content", get_upstream_error(files_df).alias(ERROR)
    ).mapInArrow(decode, row_schema)
    if (schema := parse_declared_schema(source)) is None:
        rows_df = materialize(rows_df)
        schema = [layout.typed(field) for field in _infer_schema(rows_df)]
    row_number = (
        [F.col("_row").alias(source["row_column"])] if source.get("row_column") else []
    )
    return rows_df.select(
        FILE,
        *row_number,
        *(_cell_value(field, layout.null_texts()) for field in schema),
        ERROR,
    )
