"""Load arbitrary CSV exports, taking column names from the header and inferring types from the values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from tillworks.functions.columns import quoted
from tillworks.functions.inference import infer_column_type, infer_value_type

# Corrupt record column: the raw text of a record whose field count differs from the header's, otherwise null.
MALFORMED = "_malformed"

# Approximate total number of fields sampled from the first records for initial type inference. Does not affect results.
TYPE_INFERENCE_SAMPLE_FIELDS = 50_000


class InferredTypeMismatch(ValueError):
    """Raised when the types inferred from the full dataset (``kinds``) differ from the types that were applied."""

    def __init__(self, kinds: list[str]) -> None:
        super().__init__(f"the records need the types {', '.join(kinds)}")
        self.kinds = kinds


def read_csv_export(
    spark: SparkSession, path: str, multiline: bool = True, infer_schema: bool = True
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header. Only empty fields are read as null.

    An extra pass over all well-formed records infers each column as ``bigint``, ``double`` or ``string``.
    If ``infer_schema`` is false, columns remain strings so that ``checked_types`` can infer types during the write.
    Mismatched headers raise an error rather than misaligning columns. Disable ``multiline`` if no
    field contains a line break, so that large files can be split across tasks.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        columnNameOfCorruptRecord=MALFORMED,
    )
    schema = reader.csv(path).schema
    value_columns = [
        nullif(col(quoted(name)), lit("")).alias(name) for name in schema.names
    ]
    parsed_df = reader.schema(schema.add(MALFORMED, "string")).csv(path)
    # The generator prevents column pruning, which would stop the parser from detecting missing fields.
    raw_df = parsed_df.select(
        inline(array(struct(*map(quoted, parsed_df.columns))))
    ).select(*value_columns, MALFORMED)
    if not infer_schema:
        return raw_df
    return cast_columns(
        raw_df,
        raw_df.agg(
            *(
                infer_column_type(_null_if_malformed(name))
                for name in raw_df.columns[:-1]
            )
        ).first(),
    )


def infer_types_from_sample(text: DataFrame) -> list[str]:
    """Infer column types from the first records of an untyped export, using the rules of ``infer_column_type``."""
    columns = text.columns[:-1]
    sample_rows = text.select(
        *(infer_value_type(_null_if_malformed(name)) for name in columns)
    ).take(TYPE_INFERENCE_SAMPLE_FIELDS // len(columns))
    return [
        max(filter(None, (row[index] for row in sample_rows)), default="double")
        for index in range(len(columns))
    ]


@contextmanager
def checked_types(text: DataFrame, kinds: list[str]) -> Iterator[DataFrame]:
    """Yield an untyped export cast to ``kinds``, the types inferred from a sample, and validate them on exit.

    The block must write the entire DataFrame exactly once. Types are inferred from all well-formed records during
    that write. If they differ, ``InferredTypeMismatch`` is raised and the output must be discarded.
    """
    columns = text.columns[:-1]
    observation = Observation()
    # Skip inference for string columns, since their type cannot widen any further.
    type_exprs = (
        (
            lit(data_type)
            if data_type == "string"
            else infer_column_type(_null_if_malformed(name))
        ).alias(name)
        for name, data_type in zip(columns, kinds, strict=True)
    )
    yield cast_columns(text.observe(observation, *type_exprs), kinds)
    metrics = observation.get
    if (inferred_types := [metrics[name] for name in columns]) != kinds:
        raise InferredTypeMismatch(inferred_types)


def cast_columns(text: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Cast an untyped export to the types in ``kinds``, assuming they are valid for all records."""
    typed_columns = (
        (
            col(quoted(name))
            if data_type == "string"
            else trim(quoted(name)).try_cast(data_type)
        ).alias(name)
        for name, data_type in zip(text.columns[:-1], kinds, strict=True)
    )
    return text.select(*typed_columns, MALFORMED)


def _null_if_malformed(column_name: str) -> Column:
    return when(isnull(MALFORMED), col(quoted(column_name)))
