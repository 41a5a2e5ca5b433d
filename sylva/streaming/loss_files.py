"""Loss delivered in numbered files, where a file sent again replaces what it delivered before.

Totals cannot simply be added up here, because a replaced sending has to leave
them again.  Three tables below the output folder are kept current, each as
versions:

* ``contributions``: what each file adds to each district and year, partitioned by
  a bucket of the district;
* ``files``: each file's highest sending so far, and the buckets it reaches;
* ``table``: the published totals, partitioned by the same bucket.

A batch of rows touches the buckets its files reach now and reached before.  Only
these are summed anew, from the contributions that still count, so no total is
ever corrected by subtraction.  Contributions carry the number of their batch: a
batch that runs again after a stop first takes out what it had written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylva import schemas
from sylva.operators import thresholds as th
from sylva.plans.common import output_dir
from sylva.sources.versions import VersionedTable
from sylva.streaming.loss_stream import start_query, table_stream

BUCKETS = 16  # of a new table; choose it so that a bucket of contributions holds a few GB
FILES = T.StructType([*schemas.struct("part int, file_id bigint, sending int").fields,
                      T.StructField("buckets", T.ArrayType(T.IntegerType()))])
PUBLISHED = T.StructType([*schemas.LOSS_SUMS.fields, T.StructField("bucket", T.IntegerType())])


def _bucket(columns: Iterable[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def _wide_names(thresholds: Iterable[int]) -> list[str]:
    return [th.wide_column(m, t) for m in th.LOSS_MEASURES for t in thresholds]


class FileSums:
    """The tables of one output folder.  The bucket count is stored with them; later runs keep it."""

    def __init__(self, spark: SparkSession, out_dir: str, thresholds: Iterable[int] = th.DEFAULT_THRESHOLDS,
                 buckets: int = BUCKETS):
        self.thresholds = th.normalize_thresholds(thresholds)
        wide = [T.StructField(n, T.DoubleType()) for n in _wide_names(self.thresholds)]
        contribution = schemas.struct("file_id bigint, sending int, batch bigint, adm0 string, adm1 int, adm2 int, "
                                      f"loss_yr int, {th.MAX_DENSITY} int, bucket int")
        self.contributions = VersionedTable(
            spark, f"{out_dir}/contributions", T.StructType([*contribution.fields, *wide]), "bucket")
        self.files = VersionedTable(spark, f"{out_dir}/files", FILES, "part")
        self.table = VersionedTable(spark, f"{out_dir}/table", PUBLISHED, "bucket")
        notes = {**self.contributions.version().notes, **self.files.version().notes}
        self.notes = {"buckets": notes.get("buckets", str(buckets)),
                      "thresholds": notes.get("thresholds", ",".join(map(str, self.thresholds)))}
        if self.notes["thresholds"] != ",".join(map(str, self.thresholds)):
            raise ValueError(f"{out_dir} holds sums for the thresholds {self.notes['thresholds']}")
        self.buckets = int(self.notes["buckets"])

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def _standing(self, rows: DataFrame, parts: list[int]) -> DataFrame:
        """Per arrived file: its sending before (NULL if new), the one that counts now, and its buckets before."""
        known = self.files.read(parts=parts).select(
            F.col("file_id").alias("_file"), F.col("sending").alias("before"), "buckets")
        return rows.join(known, F.col("file_id").eqNullSafe(F.col("_file")), "left").select(
            "part", "file_id", "before", F.greatest("arrived", "before").alias("counts"), "buckets")

    def absorb(self, rows: DataFrame, batch: int) -> None:
        """Bring the totals up to date with a batch of delivered rows; doing it twice changes nothing."""
        arrived = rows.groupBy("file_id").agg(F.max("sending").alias("arrived")).withColumn(
            "part", _bucket(["file_id"], self.buckets)).persist()
        parts = [r[0] for r in arrived.select("part").distinct().collect()]
        standing = self._standing(arrived, parts).persist()
        by_file = F.col("file_id").eqNullSafe(F.col("_file"))
        current = standing.select(F.col("file_id").alias("_file"), "counts")
        sums = th.wide_threshold_sums(rows, ("file_id", "sending", *th.LOSS_KEYS), "thresh", th.LOSS_MEASURES,
                                      self.thresholds, False)
        added = (sums.join(current, by_file & (F.col("sending") == F.col("counts")), "left_semi")
                 .withColumnsRenamed(dict(zip(th.LOSS_KEYS, th.LOSS_KEY_NAMES)))
                 .withColumns({"batch": F.lit(batch), "bucket": _bucket(th.DISTRICT_KEYS, self.buckets)})).persist()
        try:
            replaced = F.col("before") < F.col("counts")
            left = standing.where(replaced).select(F.explode("buckets").alias("bucket"))
            touched = [r[0] for r in added.select("bucket").union(left).distinct().collect()]
            if touched:
                out = standing.where(replaced).select(F.col("file_id").alias("_file"), "counts")
                stay = (self.contributions.read(parts=touched).where(F.col("batch") != batch)
                        .join(out, by_file & (F.col("sending") < F.col("counts")), "left_anti"))
                version = self.contributions.replace(stay.unionByName(added), parts=touched, notes=self.notes)
                self.table.replace(self._totals(self.contributions.rows_of(version, touched)), parts=touched)
            self._record(standing, added, parts)
        finally:
            for kept in (arrived, standing, added):
                kept.unpersist()

    def _totals(self, contributions: DataFrame) -> DataFrame:
        keys = ("bucket", *th.LOSS_KEY_NAMES)
        wide = contributions.groupBy(*keys).agg(
            F.max(th.MAX_DENSITY).alias(th.MAX_DENSITY), *[F.sum(n).alias(n) for n in _wide_names(self.thresholds)])

        def values(t: int) -> list[Column]:
            return [F.col(th.wide_column(m, t)).alias(m) for m in th.LOSS_MEASURES]

        return th.unpivot_thresholds(wide, [F.col(k) for k in keys], self.thresholds,
                                     exists=lambda t: F.col(th.MAX_DENSITY) > t, values=values)

    def _record(self, standing: DataFrame, added: DataFrame, parts: list[int]) -> None:
        """Store each arrived file's sending and the buckets it reaches, last of all."""
        reached = added.groupBy(F.col("file_id").alias("_file")).agg(F.collect_set("bucket").alias("reached"))
        none = F.array().cast("array<int>")
        same = F.when(F.col("before") == F.col("counts"), F.col("buckets"))
        now = standing.join(reached, F.col("file_id").eqNullSafe(F.col("_file")), "left").select(
            "part", "file_id", F.col("counts").alias("sending"),
            F.array_union(F.coalesce(same, none), F.coalesce("reached", none)).alias("buckets"))
        others = self.files.read(parts=parts).join(
            standing.select(F.col("file_id").alias("_file")), F.col("file_id").eqNullSafe(F.col("_file")), "left_anti")
        self.files.replace(others.unionByName(now), parts=parts, notes=self.notes)


def start_file_sums(deliveries: DataFrame, out_dir: str, thresholds: Iterable[int] = th.DEFAULT_THRESHOLDS,
                    available_now: bool = False, trigger_interval: str | None = None,
                    buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the totals below ``out_dir`` current while rows of numbered files arrive."""
    sums = FileSums(deliveries.sparkSession, out_dir, thresholds, buckets)
    return start_query(deliveries.writeStream.foreachBatch(sums.absorb), f"{out_dir}/_checkpoint", available_now,
                       trigger_interval)


def loss_files_stream(spark: SparkSession, source_dir: str, thresholds: Iterable[int] = th.DEFAULT_THRESHOLDS,
                      out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative loss per district from numbered files, of which only the last sending counts."""
    base = output_dir(spark, out_dir, "loss-files-stream")
    start_file_sums(table_stream(spark, source_dir, "loss_files", max_files_per_trigger), base, thresholds,
                    available_now=True).awaitTermination()
    return FileSums(spark, base, thresholds).read()


LOSS_FILES_STREAM_SQL = """
WITH used AS (SELECT file_id, max(sending) AS sending FROM loss_files GROUP BY file_id)
SELECT l.iso AS adm0, l.adm1, l.adm2, l.year AS loss_yr, t.tcd,
       CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss, CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
FROM loss_files l
JOIN used u ON l.file_id = u.file_id AND l.sending = u.sending
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
GROUP BY l.iso, l.adm1, l.adm2, l.year, t.tcd
"""
