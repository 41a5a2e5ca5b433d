"""Distributed reads of the input tables with declared schemas.

A table ``name`` lives at ``<source_dir>/<name>.parquet`` (a file or a folder
of part files).  Reads always use the declared schema from ``sylva.schemas``,
so column pruning and filter pushdown reach the Parquet scan, and a file whose
columns do not fit the declaration fails the job before any work is done.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import schemas

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def table_path(source_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A delivered file does not fit the declared schema."""


def check_file_schema(found: T.StructType, declared: T.StructType,
                      measures: Iterable[str] = schemas.MEASURES) -> bool:
    """Check a file's own schema against the declaration.

    Every declared column must be present.  Measures may have any numeric
    type (they are cast to DOUBLE); other columns must match exactly.
    Returns True when the file can be read with the declared schema as is.
    """
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    exact = True
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            raise SchemaMismatch(f"column {field.name!r} is missing")
        if got == field.dataType:
            continue
        if field.name in measures and isinstance(got, _NUMERIC):
            exact = False
            continue
        if isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType):
            raise SchemaMismatch(
                f"column {field.name!r} holds local times; UTC instants are required")
        raise SchemaMismatch(
            f"column {field.name!r} is {got.simpleString()}, "
            f"declared {field.dataType.simpleString()}")
    return exact


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None, check: bool = True) -> DataFrame:
    """Read one input table with its declared schema."""
    declared = schema or schemas.TABLES[name]
    path = table_path(source_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        if not check_file_schema(found, declared):
            raw = spark.read.parquet(path)
            return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                for f in declared.fields])
    return spark.read.schema(declared).parquet(path)


# What a reader returns for a column that a file lacks, as SQL.  No delivery holds these values.
_LACKING = {
    T.IntegerType(): "CAST('-2147483648' AS INT)",
    T.LongType(): "CAST('-9223372036854775808' AS BIGINT)",
    T.DoubleType(): "CAST('-1.7976931348623157E308' AS DOUBLE)",
    T.StringType(): "'(this column is not in the file)'",
    T.TimestampType(): "TIMESTAMP '0001-01-01 00:00:00'",
}


def read_delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table so that any file which does not fit the declaration fails the job.

    ``read_table`` looks at one file.  Here every task checks the files it reads: a
    column of another type is an error of the reader, and a column that a file
    lacks comes back as a mark, which is an error too.
    """
    declared, path = schemas.TABLES[name], table_path(source_dir, name)
    if not check_file_schema(spark.read.parquet(path).schema, declared):
        return read_table(spark, source_dir, name)  # measures are cast from what the files hold
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {
        "CURRENT_DEFAULT": _LACKING[f.dataType], "EXISTS_DEFAULT": _LACKING[f.dataType]}) for f in declared.fields])
    rows = spark.read.schema(marked).parquet(path)
    return rows.select(*[
        F.when(F.col(f.name) == F.expr(_LACKING[f.dataType]),
               F.raise_error(F.concat(F.lit(f"column {f.name!r} is missing in "), F.col("_metadata.file_path"))))
        .otherwise(F.col(f.name)).cast(f.dataType).alias(f.name) for f in declared.fields])


def register_tables(spark: SparkSession, source_dir: str,
                    names: Iterable[str]) -> dict[str, DataFrame]:
    """Expose input tables to stored SQL as session views under their names."""
    frames = {}
    for name in names:
        df = read_table(spark, source_dir, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


class SourceTables:
    """The input tables of one job: each is read and schema-checked once,
    and registered as a session view at most once."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}
        self._views: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def get(self, *names: str) -> list[DataFrame]:
        return [self[n] for n in names]

    def register(self, names: Iterable[str]) -> None:
        for name in names:
            if name not in self._views:
                self[name].createOrReplaceTempView(name)
                self._views.add(name)
