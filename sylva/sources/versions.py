"""Published tables of which every change is a new version.

A change writes its rows to a new folder and then adds one line to the table's
list of versions.  The line names the folders, and within them the partitions,
that make up the table from then on.  Spark moves the finished line into place as one
file, so a reader finds the old version or the new one, and a stop at any point
leaves the table as it was or as it should be.  Rows that a change leaves alone
are never rewritten, and data that a reader has begun to read is never removed.

A table has one writer at a time.  A change that finds a version newer than the
one it started from fails and publishes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.sources.sinks import finish_swap

_LINE = "version bigint, loads array<struct<load:string,parts:array<string>>>, notes map<string,string>"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class TableMoved(RuntimeError):
    """Another writer has published a version meanwhile."""


class Version(NamedTuple):
    """One state of a table: the partitions of each load that count, and the writer's notes."""
    number: int
    loads: tuple[tuple[str, tuple[str, ...]], ...]
    notes: dict[str, str]


class VersionedTable:
    """A table partitioned by one column, kept as versions below ``path``.

    ``path`` may hold a plain partitioned Parquet table from before; the first
    change takes it over as it is.  Read such a table through this class from then on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: str):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        others = [f for f in schema.fields if f.name != partition_by]
        self._loads = f"{self.path}/_loads"  # readers of a plain table pass over such names
        self.schema, self._stored = schema, T.StructType([*others, schema[partition_by]])

    def _lines(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LINE).json(f"{self.path}/_versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _parts_in(self, folder: str) -> tuple[str, ...]:
        """The partitions of a plain table; none if it has no files."""
        try:
            table = self.spark.read.schema(self._stored).parquet(folder)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return ()
        values = table.select(F.col(self.partition_by).cast("string")).distinct().collect()
        return tuple(sorted(_NO_VALUE if r[0] is None else r[0] for r in values))

    def _written_parts(self, folder: str) -> tuple[str, ...]:
        """The partitions of a load just written, by the names of its folders: every file in them has rows."""
        files = self.spark.read.schema(self._stored).parquet(folder).inputFiles()
        names = {unquote(file).split("/")[-2] for file in files}
        return tuple(sorted(name.removeprefix(f"{self.partition_by}=") for name in names))

    def version(self, number: int | None = None) -> Version:
        """The newest version, or the one numbered ``number``; number 0 is the table before any change."""
        lines = self._lines()
        if lines is not None and number is not None:
            lines = lines.where(F.col("version") == number)
        line = lines.orderBy(F.desc("version")).first() if lines is not None else None
        if line:
            return Version(line.version, tuple((x.load, tuple(x.parts)) for x in line.loads), dict(line.notes or {}))
        if number:
            raise ValueError(f"{self.path} has no version {number}")
        finish_swap(self.spark, self.path)
        parts = self._parts_in(self.path)
        return Version(0, (("", parts),) if parts else (), {})

    def read(self, number: int | None = None, parts: Iterable[object] | None = None) -> DataFrame:
        """The table's rows; with ``parts``, only those partitions are listed and read."""
        return self.rows_of(self.version(number), parts)

    def rows_of(self, version: Version, parts: Iterable[object] | None = None) -> DataFrame:
        """The rows of a version read before, so that several reads see one state."""
        wanted = None if parts is None else {_NO_VALUE if p is None else str(p) for p in parts}
        first, later = [], []
        for load, held in version.loads:
            below = f"{self._loads}/load={load}" if load else self.path
            (later if load else first).extend(
                f"{below}/{self.partition_by}={p}" for p in held if wanted is None or p in wanted)
        found = None
        for base, folders in ((self.path, first), (self._loads, later)):
            if not folders:
                continue
            rows = (self.spark.read.schema(self._stored).option("basePath", base).parquet(*folders)
                    .select(*self.schema.names))
            found = rows if found is None else found.union(rows)
        # The filter tells the planner that there are no rows, so joins with them cost nothing.
        return self.spark.createDataFrame([], self.schema).where(F.lit(False)) if found is None else found

    def _publish(self, base: Version, rows: DataFrame, gone: Iterable[object] | None, notes: Mapping[str, str]) -> Version:
        load = uuid.uuid4().hex
        folder = f"{self._loads}/load={load}"
        present = {c.lower() for c in rows.columns}
        rows.select(*[(F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in self._stored.fields]).write.partitionBy(self.partition_by).parquet(folder)
        parts = self._written_parts(folder)
        dropped = set(parts) if gone is None else {_NO_VALUE if p is None else str(p) for p in gone}
        kept = [(old, tuple(p for p in held if p not in dropped)) for old, held in base.loads]
        loads = tuple((old, held) for old, held in [*kept, (load, parts)] if held)
        if self.version().number != base.number:
            raise TableMoved(f"{self.path} has changed since version {base.number}; run the change again")
        new = Version(base.number + 1, loads, {**base.notes, **notes})
        line = self.spark.createDataFrame([(new.number, [(a, list(b)) for a, b in loads], new.notes)], _LINE)
        line.coalesce(1).write.mode("append").json(f"{self.path}/_versions")
        return new

    def append(self, rows: DataFrame, base: Version | None = None, notes: Mapping[str, str] = {}) -> Version:
        """Add rows; everything before stays as it is.  Columns that ``rows`` lacks are NULL."""
        return self._publish(base or self.version(), rows, (), notes)

    def replace(self, rows: DataFrame, parts: Iterable[object] | None = None, base: Version | None = None,
                notes: Mapping[str, str] = {}) -> Version:
        """Replace whole partitions: those in ``rows``, or exactly ``parts``, which may come out empty."""
        return self._publish(base or self.version(), rows, parts, notes)

    def rewrite(self, rows: DataFrame, base: Version | None = None, notes: Mapping[str, str] = {}) -> Version:
        """Replace the whole table, which ``rows`` may be derived from."""
        base = base or self.version()
        return self._publish(base, rows, {p for _, held in base.loads for p in held}, notes)
