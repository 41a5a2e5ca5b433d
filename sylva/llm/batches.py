"""Shared helpers: texts in Arrow batches, work tables, partition totals."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sylva.session import new_run_dir

# Arrow type of each Spark type that the operators add as a column.
ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
    "array<binary>": pa.list_(pa.binary()), "array<double>": pa.list_(pa.float64()),
}


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a missing text is empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [x or b"" for x in values.cast(pa.binary()).to_pylist()]


def struct_of(fields: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in fields])


def arrays_of(columns: Sequence, fields: Sequence[tuple[str, str]]) -> list[pa.Array]:
    return [c if isinstance(c, pa.Array) else pa.array(c, type=ARROW_TYPES[kind])
            for c, (_, kind) in zip(columns, fields, strict=True)]


def append_columns(df: DataFrame, text_column: str, fields: Sequence[tuple[str, str]],
                   prepare: Callable[[], Callable[[list[bytes]], Sequence]]) -> DataFrame:
    """Add columns computed from one text column, row by row, with no shuffle.

    ``prepare`` runs once per task and returns the function that turns a batch
    of texts into the new columns.  A column of ``df`` that has the name of a
    new one is replaced, as ``withColumn`` does.
    """
    new = {name.lower() for name, _ in fields} - {text_column.lower()}
    source = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in new])
    schema = T.StructType(source.schema.fields + struct_of(fields).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            added = arrays_of(compute(texts_of(batch, text_column)), fields)
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    return source.mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs at most the stage that runs,
    and several later reads do not repeat the work.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (by default ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_bytes(path: str) -> bytes:
    """A vocabulary file's content, read once by the caller and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()
