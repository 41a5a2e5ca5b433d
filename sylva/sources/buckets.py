"""Published tables divided into buckets of keys, so that a change rewrites only what it touches.

Which bucket a key belongs to is written in a directory, stored with every version of
the table: a bucket ``16.3`` holds the keys whose hash leaves 3 when divided by 16.  A
bucket that has grown too large is split in two when a change rewrites it anyway; all
others stay where they are.  Since runs read the directory rather than choose a bucket
count, they cannot disagree about it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.sources.versions import Version, VersionedTable

FIRST_BUCKETS = 16
BUCKET_ROWS = 20_000_000  # about 1 GB of a table of ten columns


def _split(name: str, rows: int, most: int) -> list[str]:
    """The bucket itself, or the parts that should hold at most ``most`` rows each."""
    if rows <= most:
        return [name]
    size, rest = map(int, name.split("."))
    return [part for low in (rest, rest + size) for part in _split(f"{2 * size}.{low}", rows // 2, most)]


class BucketedTable:
    """A versioned table in buckets of the columns ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 bucket_rows: int = BUCKET_ROWS):
        self.keys, self.bucket_rows = tuple(keys), bucket_rows
        self.table = VersionedTable(
            spark, path, T.StructType([*schema.fields, T.StructField("bucket", T.StringType())]), "bucket")

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    @staticmethod
    def directory(version: Version) -> list[str]:
        """The names of all buckets."""
        stored = version.notes.get("buckets")
        return stored.split(",") if stored else [f"{FIRST_BUCKETS}.{k}" for k in range(FIRST_BUCKETS)]

    def _bucket(self, names: Sequence[str]) -> Column:
        leaves = [(*map(int, name.split(".")), name) for name in names]
        widest = max(size for size, _, _ in leaves)
        of = [""] * widest
        for size, rest, name in leaves:
            of[rest::size] = [name] * (widest // size)
        return F.array(*map(F.lit, of))[F.pmod(F.xxhash64(*self.keys), F.lit(widest)).cast("int")]

    def _placed(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        # Adaptive execution divides a large bucket over several tasks and packs small ones together.
        return rows.withColumn("bucket", self._bucket(names)).hint("rebalance", "bucket")

    def write(self, rows: DataFrame, notes: Mapping[str, str] = {}) -> None:
        """Replace the whole table."""
        base = self.table.version()
        names = self.directory(base)
        self.table.rewrite(self._placed(rows, names), base, {**notes, "buckets": ",".join(names)})

    def change(self, touched: DataFrame, merge: Callable[[DataFrame], DataFrame], notes: Mapping[str, str] = {}) -> list[str]:
        """Rewrite the buckets that hold the keys in ``touched``; returns their names.

        ``merge`` gets the current rows of these buckets and returns their new ones.
        """
        base = self.table.version()
        if base.loads and "buckets" not in base.notes:
            self.write(self.read())  # a plain table from before, whose partitions follow another rule
            base = self.table.version()
        names = self.directory(base)
        parts = sorted(r[0] for r in touched.select(self._bucket(names)).distinct().collect())
        if parts:
            current = self.table.rows_of(base, parts)
            # Counts come from the files' footers.
            sizes = dict(current.groupBy("bucket").count().collect())
            names = [part for name in names for part in _split(name, sizes.get(name, 0), self.bucket_rows)]
            self.table.replace(self._placed(merge(current.drop("bucket")), names), parts, base,
                               {**notes, "buckets": ",".join(names)})
        return parts
