"""Read source records from five file formats into a common schema and cast them to their declared types.

Every reader returns *raw records*: ``file_path``, the declared columns as strings, and three validation columns
that are null for valid records. A rejected record has a ``reason`` and its raw text in ``record``. An unreadable
file produces a single row with ``error`` set. Malformed input never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    from_csv,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    sequence,
    split,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillworks.functions.inference import infer_column_type, infer_value_type
from tillworks.functions.numbers import parse_exact
from tillworks.sources import decoders
from tillworks.sources.folders import DropFolder
from tillworks.sources.releases import Release

_VALIDATION_COLUMNS = ["reason", "record", "error"]
_REJECTED_COLUMNS = ["file_path", "reason", "record"]


@dataclass(frozen=True)
class Field:
    """A mapping from a field's ``label`` in the source files to its target ``column`` and data type."""

    label: str
    column: str
    data_type: StringType | IntegralType | DecimalType


@dataclass(frozen=True)
class RecordSchema:
    """The ordered fields of a record type, along with its XML root and record tags."""

    fields: Sequence[Field]
    root_tag: str = "records"
    record_tag: str = "record"

    @property
    def labels(self) -> list[str]:
        """The field names used in source files."""
        return [field.label for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The target column names."""
        return [field.column for field in self.fields]

    @property
    def text_fields(self) -> list[StructField]:
        """The columns as string fields, before casting."""
        return [StructField(name, StringType()) for name in self.columns]


def read_delimited(
    folder: DropFolder, layout: RecordSchema, ending: str = "csv", separator: str = ","
) -> DataFrame:
    """Read raw records, with their file's ``modified_at``, from delimited files with a header and one record per line.

    Fields are matched by position and may be double-quoted. Empty or missing fields are null, and lines
    with too many fields are rejected.
    """
    line = col("line")
    num_fields = len(layout.fields)
    separator_pattern = re.escape(separator)
    field_pattern = rf'(?:"(?:[^"]|"")*+"?+)?+[^{separator_pattern}]*+'
    # The CSV parser fails on very wide lines, so use it only for lines that contain quotes and have no extra fields.
    parsed_csv = from_csv(
        line, StructType(layout.text_fields).toDDL(), {"sep": separator, "escape": '"'}
    )
    unquoted = when(
        line.contains('"')
        & ~line.rlike(f"^(?:{field_pattern}{separator_pattern}){{{num_fields}}}"),
        parsed_csv,
    )
    cells = when(~line.contains('"'), split(line, separator_pattern, num_fields + 1))
    # The generator ensures each line is parsed only once, however many downstream filters reference its fields.
    parsed_df = folder.lines(ending).select(
        "*", inline(array(struct(unquoted.alias("unquoted"), cells.alias("cells"))))
    )

    has_extra_fields = coalesce(array_size("cells") > num_fields, isnull("unquoted"))
    value_columns = (
        coalesce(col("unquoted")[name], nullif(get("cells", index), lit(""))).alias(
            name
        )
        for index, name in enumerate(layout.columns)
    )
    return parsed_df.select(
        "file_path",
        "modified_at",
        *value_columns,
        when(has_extra_fields, f"more than {num_fields} fields").alias("reason"),
        when(has_extra_fields, line).alias("record"),
        lit(None).cast("string").alias("error"),
    )


def read_json(folder: DropFolder, layout: RecordSchema) -> DataFrame:
    """Read raw records, with a zero-based ``position``, from files that each contain one JSON array of objects."""
    return _decode_files(
        folder,
        "json",
        partial(decoders.json_records, layout.labels),
        layout.text_fields,
    )


def read_json_lines(
    folder: DropFolder, layout: RecordSchema, ending: str = "jsonl"
) -> DataFrame:
    """Read raw records from JSON Lines files. Skip blank lines and reject each line that is not a single JSON object."""
    schema = StructType(
        [
            StructField("file_path", StringType()),
            *layout.text_fields,
            StructField("record", StringType()),
        ]
    )
    lines_df = (
        folder.lines(ending, header=False)
        .where(col("line").rlike(r"\S"))
        .select("file_path", "line")
    )
    decoded_df = lines_df.mapInArrow(
        partial(decoders.json_lines, layout.labels, to_arrow_schema(schema)), schema
    )
    reason = when(isnotnull("record"), "not one JSON object")
    return decoded_df.withColumns({"reason": reason, "error": lit(None).cast("string")})


def read_xml(folder: DropFolder, layout: RecordSchema) -> DataFrame:
    """Read raw records, with a zero-based ``position``, from the children of each XML document's root."""
    decoder = partial(
        decoders.xml_records, layout.root_tag, layout.record_tag, layout.labels
    )
    return _decode_files(folder, "xml", decoder, layout.text_fields)


def read_xml_elements(
    folder: DropFolder, layout: RecordSchema, tag: str | None = None
) -> DataFrame:
    """Return one row per element matching ``tag`` at any depth, with its ``position`` and nested ``records``.

    If no tag is given, return one row per document for its root element.
    """
    decoder = partial(
        decoders.xml_elements,
        tag or layout.root_tag,
        layout.record_tag,
        layout.labels,
        not tag,
    )
    return _decode_files(
        folder,
        "xml",
        decoder,
        [StructField("records", ArrayType(StructType(layout.text_fields)))],
    )


def read_workbooks(folder: DropFolder, layout: RecordSchema) -> DataFrame:
    """Read raw records from the first sheet of each workbook. ``position`` is the sheet row number."""
    return _decode_files(
        folder,
        "xlsx",
        partial(decoders.sheet_rows, len(layout.fields)),
        layout.text_fields,
    )


def read_workbook_cells(folder: DropFolder) -> DataFrame:
    """Return one record per non-empty cell below the header of each workbook's first sheet, for any column layout.

    ``data_type`` is inferred per file and column, and indicates whether the value is stored in ``bigint_value``,
    ``double_value`` or ``string_value``. ``position`` is the zero-based column index.
    """
    fields = StructType.fromDDL(
        "sheet_row int, column_name string, text string, stored string"
    ).fields
    cells_df = _decode_files(folder, "xlsx", decoders.sheet_cells, fields)
    # A numeric cell such as 1.0 counts as an integer, but a text cell only does if it is written as one.
    numeric_text = when(isnull("stored"), trim("text")).otherwise(
        regexp_replace("text", r"\.0+\z", "")
    )
    # Window partitions are bounded, since XLSX limits a column to about a million cells.
    inferred_type = F.max(infer_value_type(numeric_text)).over(
        Window.partitionBy("file_path", "position")
    )
    values_by_type = {
        "bigint": numeric_text,
        "double": numeric_text,
        "string": coalesce("stored", "text"),
    }
    typed_columns = (
        when(col("data_type") == name, value.try_cast(name)).alias(f"{name}_value")
        for name, value in values_by_type.items()
    )
    location_columns = ["file_path", "sheet_row", "position", "column_name"]
    return cells_df.withColumn("data_type", inferred_type).select(
        *location_columns, "data_type", *typed_columns, *_VALIDATION_COLUMNS
    )


# Reader functions by file extension.
READERS = {
    "csv": read_delimited,
    "txt": partial(read_delimited, ending="txt", separator="\t"),
    "json": read_json,
    "xml": read_xml,
    "xlsx": read_workbooks,
}


def read_records(
    folder: DropFolder, layout: RecordSchema, formats: Sequence[str] = tuple(READERS)
) -> DataFrame:
    """Read and union raw records from several file formats, with each file's extension in ``format``."""
    if not formats or not set(formats) <= READERS.keys():
        raise ValueError(
            f"formats must be some of {', '.join(READERS)}, not {list(formats)}"
        )
    dfs = (
        READERS[extension](folder, layout).select(
            "file_path",
            lit(extension).alias("format"),
            *layout.columns,
            *_VALIDATION_COLUMNS,
        )
        for extension in dict.fromkeys(formats)
    )
    return reduce(DataFrame.unionByName, dfs)


def cast_numeric_fields(
    raw_df: DataFrame, layout: RecordSchema, reject_invalid: bool = True
) -> DataFrame:
    """Cast the numeric fields of raw records to their declared types. Blank values become null.

    A record is rejected if a value is not a plain number that fits its type. If ``reject_invalid``
    is false, the value becomes null and the record is kept.
    """
    numeric_fields = [
        field for field in layout.fields if not isinstance(field.data_type, StringType)
    ]
    if not reject_invalid:
        return raw_df.withColumns(
            {
                field.column: parse_exact(field.column, field.data_type)
                for field in numeric_fields
            }
        )

    temp_columns = {f"_typed_{field.column}": field for field in numeric_fields}
    cast_errors = (
        when(
            isnull(name) & (trim(field.column) != ""),
            f"{field.label} is no {field.data_type.simpleString()}",
        )
        for name, field in temp_columns.items()
    )
    parsed_df = raw_df.withColumns(
        {
            name: parse_exact(field.column, field.data_type)
            for name, field in temp_columns.items()
        }
    )
    validated_df = mark_rejected(parsed_df, layout, coalesce(*cast_errors, lit(None)))
    return validated_df.withColumns(
        {field.column: col(name) for name, field in temp_columns.items()}
    ).drop(*temp_columns)


def find_validation_errors(raw_df: DataFrame, layout: RecordSchema) -> DataFrame:
    """Return error details for unreadable files and for raw records that ``cast_numeric_fields`` would reject.

    The ``reason`` is either ``too_many_fields``, with the whole line as ``value``, or ``bad_number``, with the first
    ``field`` that does not fit its type and its trimmed text as ``value``.
    """

    def build_error(reason: str, label: str | None, value: Column) -> Column:
        return struct(
            lit(reason).alias("reason"),
            lit(label).cast("string").alias("field"),
            value.alias("value"),
        )

    cast_errors = (
        when(
            (trim(field.column) != "")
            & parse_exact(field.column, field.data_type).isNull(),
            build_error("bad_number", field.label, trim(field.column)),
        )
        for field in layout.fields
        if not isinstance(field.data_type, StringType)
    )
    first_error = coalesce(
        when(isnotnull("reason"), build_error("too_many_fields", None, col("record"))),
        *cast_errors,
    )
    record = coalesce("record", to_json(struct(*layout.columns))).alias("record")
    invalid_df = raw_df.withColumn("fault", first_error).where(
        "fault IS NOT NULL OR error IS NOT NULL"
    )
    return invalid_df.select("file_path", "format", "fault.*", record, "error")


def mark_rejected(
    records_df: DataFrame, layout: RecordSchema, reason: Column
) -> DataFrame:
    """Mark records as rejected where ``reason`` is not null, preserving existing rejections."""
    record_json = when(isnotnull("reason"), to_json(struct(*layout.columns)))
    flagged_df = records_df.withColumn(
        "reason", coalesce("reason", when(isnull("error"), reason))
    )
    return flagged_df.withColumn("record", coalesce("record", record_json))


def accepted(records_df: DataFrame) -> DataFrame:
    """Return the valid records without the validation columns."""
    return records_df.where("reason IS NULL AND error IS NULL").drop(
        *_VALIDATION_COLUMNS
    )


def rejected(records_df: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``reason`` and text of each rejected record."""
    return records_df.where("reason IS NOT NULL").select(*_REJECTED_COLUMNS)


def publish_records(
    release: Release,
    table_name: str,
    records_df: DataFrame,
    columns: Sequence[str] = (),
) -> None:
    """Write valid records to ``table_name`` and the rest to ``rejected`` or ``unreadable``, parsing each file once."""
    destination = when(isnotnull("error"), "unreadable").when(
        isnotnull("reason"), "rejected"
    )
    output_columns = columns or [
        column for column in records_df.columns if column not in _VALIDATION_COLUMNS
    ]
    columns_by_table = {
        table_name: output_columns,
        "rejected": _REJECTED_COLUMNS,
        "unreadable": ["file_path", "error"],
    }
    release.route(records_df, destination.otherwise(table_name), columns_by_table)


def publish_totals(
    release: Release,
    table_name: str,
    records_df: DataFrame,
    key: str,
    total: Column,
    condition: Column | bool = True,
) -> None:
    """Like ``publish_records``, but aggregate valid records to a ``total`` per key, filtered by ``condition``.

    Invalid rows pass through the same aggregation as groups of identical rows, so each file is still parsed only once.
    """
    is_valid = expr("reason IS NULL AND error IS NULL")
    group_columns = [
        when(is_valid, col(key)).alias(key),
        when(~is_valid, col("file_path")).alias("file_path"),
        *_VALIDATION_COLUMNS,
    ]
    totals_df = records_df.groupBy(*group_columns).agg(
        total.alias("total"), count("*").alias("records")
    )
    repeat_count = when(~is_valid, col("records")).when(isnotnull(key) & condition, 1)
    exploded_df = totals_df.withColumn(
        "records", explode(sequence(lit(1), repeat_count))
    )
    publish_records(
        release,
        table_name,
        exploded_df.select(key, "total", "file_path", *_VALIDATION_COLUMNS),
        [key, "total"],
    )


def validation_summary_by_file(
    folder: DropFolder, records_df: DataFrame, formats: Sequence[str] = tuple(READERS)
) -> DataFrame:
    """Return ``accepted`` and ``rejected`` record counts and a ``readable`` flag for every file in the given formats."""
    status_df = records_df.selectExpr(
        "file_path", "reason IS NULL AND error IS NULL AS good", "reason", "error"
    )
    combined_df = (
        folder.files(formats)
        .select("file_path")
        .unionByName(status_df, allowMissingColumns=True)
    )
    return combined_df.groupBy("file_path").agg(
        count_if("good").alias("accepted"),
        count("reason").alias("rejected"),
        every(isnull("error")).alias("readable"),
    )


def infer_types(records_df: DataFrame, layout: RecordSchema) -> DataFrame:
    """Infer the narrowest type per file and field of untyped records, and count the non-blank values as ``n_values``.

    The type is ``bigint``, ``double`` or ``string``. Fields with no values default to ``double``.
    """
    labelled_df = records_df.select(
        "file_path", *(trim(field.column).alias(field.label) for field in layout.fields)
    )
    value = nullif("value", lit(""))
    return (
        labelled_df.unpivot("file_path", None, "column_name", "value")
        .groupBy("file_path", "column_name")
        .agg(
            infer_column_type(value).alias("inferred_type"),
            count(value).alias("n_values"),
        )
    )


def _decode_files(
    folder: DropFolder,
    ending: str,
    decoder: decoders.Decoder,
    fields: Sequence[StructField],
) -> DataFrame:
    """Decode each file in the task that reads it. ``fields`` describes the decoded columns after ``position``."""
    location_fields = [
        StructField("file_path", StringType()),
        StructField("position", IntegerType()),
    ]
    schema = StructType([*location_fields, *fields, StructField("error", StringType())])
    files_df = folder.files([ending]).select("file_path", "content")
    decoded_df = files_df.mapInArrow(
        partial(decoders.decode_files, decoder, to_arrow_schema(schema)), schema
    )
    return decoded_df.withColumns(
        dict.fromkeys(["reason", "record"], lit(None).cast("string"))
    )
