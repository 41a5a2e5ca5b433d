"""Loss deliveries as a stream.

Deliveries land as Parquet files in a folder; the file source picks them up
oldest first, so micro-batches follow delivery order.  Every job keeps its
progress (source offsets and aggregation state) in a checkpoint folder below
its output folder, which must be on shared storage: a restart after a stop,
or after lost executors, resumes from the last committed batch and counts
every row exactly once.

* ``start_validated_ingest`` routes each row, with its reason, to the clean or
  quarantine partition of a file sink (exactly-once through the sink log).
* ``start_threshold_sums`` keeps cumulative loss current with a streaming
  aggregation into wide rows (one per key group, one sum per threshold).
  Each batch upserts only the groups it changed into the published table,
  rewriting only the buckets they fall in, so the table is complete and
  current after each batch.  Late and repeated rows simply add to their
  group; nothing is dropped for lateness, so no watermark is involved.
* ``start_daily_deliveries`` keeps per-day, per-tile partial counts in state
  and publishes per-day totals with exact distinct tile counts, each day
  once the stream has moved past it.

The ``*_stream`` functions run a job until the available input is consumed
(``availableNow``) and return the published result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sylva import schemas
from sylva.functions import utc_day
from sylva.operators import quality as q
from sylva.operators import thresholds as th
from sylva.plans import quality as quality_jobs
from sylva.plans import summed as summed_jobs
from sylva.plans.common import output_dir, tables
from sylva.functions import null_safe_equal
from sylva.sources.buckets import BucketedTable
from sylva.sources.sinks import overwrite_table, read_published
from sylva.sources.tables import table_path

DEFAULT_THRESHOLDS = th.DEFAULT_THRESHOLDS


def read_deliveries(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None,
                    schema: T.StructType = schemas.RAW_LOSS) -> DataFrame:
    """Stream the loss rows of a landing folder with the declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, source_dir: str, name: str = "raw_loss",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<source_dir>/<name>.parquet``, a folder of part files or one file."""
    path = table_path(source_dir, name)
    row = spark.read.parquet(path).select("_metadata.file_path").first()
    # Rows of a table that is one file come from a file of the table's name.
    if row is None or row.file_path.endswith(f"/{name}.parquet"):
        return read_deliveries(spark, source_dir.rstrip("/"), f"{name}.parquet",
                               max_files_per_trigger, schemas.TABLES[name])
    return read_deliveries(spark, path, None, max_files_per_trigger, schemas.TABLES[name])


def start_query(writer, checkpoint: str, available_now: bool, trigger_interval: str | None) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


# Validated ingest ----------------------------------------------------------------

def start_validated_ingest(deliveries: DataFrame, out_dir: str, available_now: bool = False,
                           trigger_interval: str | None = None) -> StreamingQuery:
    """Append every delivered row with its reason to ``<out_dir>/table``,
    partitioned into ``status=clean`` and ``status=quarantine`` (one folder
    per reason), so the clean rows are stored without a reason column."""
    validated = q.validate(deliveries, q.raw_loss_rules())
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    writer = (validated.withColumn("status", status).writeStream
              .format("parquet").outputMode("append").partitionBy("status", "reason")
              .option("path", out_dir + "/table"))
    return start_query(writer, out_dir + "/_checkpoint", available_now, trigger_interval)


def raw_loss_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate loss deliveries as a stream into clean and quarantine tables."""
    base = output_dir(spark, out_dir, "raw-loss-stream-ingest")
    query = start_validated_ingest(table_stream(spark, source_dir, "raw_loss",
                                                max_files_per_trigger), base, available_now=True)
    query.awaitTermination()
    published = spark.read.parquet(base + "/table")
    return published.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_LOSS.fields],
                            "reason")


# Cumulative loss ------------------------------------------------------------------

def upsert_groups(spark: SparkSession, updated: DataFrame, group_keys: list[str],
                  bucket_keys: list[str], out_dir: str, schema, groups: DataFrame | None = None) -> None:
    """Replace the rows of updated key groups in ``<out_dir>/table``.

    ``updated`` holds every current row of each group that changed (absolute
    values, not increments).  Only the buckets those groups fall in are
    rewritten, and all change at once.  Applying the same update twice gives the
    same table, so a batch re-run after a restart is safe.  ``groups`` may hold the
    keys of these groups, one row each; otherwise they are gathered from ``updated``.
    """
    rows = updated.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if groups is None:
        groups = updated.select(*group_keys).distinct()
    groups = groups.select(*[F.col(k).cast(schema[k].dataType) for k in group_keys])
    replaced = groups.select(*[F.col(k).alias(f"_u_{k}") for k in group_keys])
    updated_group = null_safe_equal(group_keys, replaced.columns)
    BucketedTable(spark, out_dir + "/table", schema, bucket_keys).change(
        groups, lambda old: old.join(replaced, updated_group, "left_anti").unionByName(rows))


def read_merged(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The current published table of a cumulative stream (without buckets)."""
    return BucketedTable(spark, out_dir + "/table", schema, ()).read()


def start_threshold_sums(deliveries: DataFrame, out_dir: str, keys: Iterable[str],
                         key_names: Iterable[str], schema,
                         thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                         available_now: bool = False,
                         trigger_interval: str | None = None,
                         complete: Callable[[DataFrame, DataFrame], DataFrame] = lambda rows, groups: rows) -> StreamingQuery:
    """Keep cumulative loss per ``keys`` and threshold current.

    State holds one wide row per key group.  Each batch emits only the groups
    it changed (update mode), with their current totals; their threshold rows
    are upserted into ``<out_dir>/table``, rewriting only the buckets they
    fall in, so the published table is complete and current after each batch.
    ``complete`` may add columns to the changed rows before they are published; it
    gets these rows and the keys of their groups.
    """
    ts = th.normalize_thresholds(thresholds)
    keys, key_names = tuple(keys), tuple(key_names)
    wide = th.wide_threshold_sums(deliveries, keys, "thresh", th.LOSS_MEASURES, ts, False)
    bucket_keys = [n for n in key_names if n in ("adm0", "adm1")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The changed groups of this batch; used several times, so kept for the batch.
        changed = batch.persist()
        try:
            groups = changed.select(*[F.col(k).alias(n) for k, n in zip(keys, key_names)])
            long = th.unpivot_thresholds(
                changed, [F.col(k).alias(n) for k, n in zip(keys, key_names)], ts,
                exists=lambda t: F.col(th.MAX_DENSITY) > t,
                values=lambda t: [F.col(th.wide_column(m, t)).alias(m) for m in th.LOSS_MEASURES])
            upsert_groups(batch.sparkSession, complete(long, groups), list(key_names), bucket_keys, out_dir, schema, groups)
        finally:
            changed.unpersist()

    writer = wide.writeStream.outputMode("update").foreachBatch(publish)
    return start_query(writer, out_dir + "/_checkpoint", available_now, trigger_interval)


NATIONAL_LOSS = schemas.struct(
    "adm0 string, loss_yr int, tcd int, area_of_loss double, biomass double")


def loss_threshold_sums_stream(spark: SparkSession, source_dir: str,
                               thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                               out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative loss per district, year and threshold, kept current from a stream."""
    base = output_dir(spark, out_dir, "loss-threshold-sums-stream")
    query = start_threshold_sums(
        table_stream(spark, source_dir, "raw_loss", max_files_per_trigger), base,
        th.LOSS_KEYS, th.LOSS_KEY_NAMES, schemas.LOSS_SUMS, thresholds, available_now=True)
    query.awaitTermination()
    return read_merged(spark, base, schemas.LOSS_SUMS)


def national_loss_stream(spark: SparkSession, source_dir: str,
                         thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                         out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """National loss per year and threshold, kept current from a stream."""
    base = output_dir(spark, out_dir, "national-loss-stream")
    query = start_threshold_sums(
        table_stream(spark, source_dir, "raw_loss", max_files_per_trigger), base,
        ("iso", "year"), ("adm0", "loss_yr"), NATIONAL_LOSS, thresholds, available_now=True)
    query.awaitTermination()
    return read_merged(spark, base, NATIONAL_LOSS)


def summed_values_incremental_stream(spark: SparkSession, source_dir: str,
                                     thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                                     out_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The wide summed table, kept current while loss deliveries arrive as a stream.

    Each batch adds the year-2000 extent and biomass of the districts it changed.
    """
    base = output_dir(spark, out_dir, "summed-values-stream")
    raw_extent, raw_biomass = tables(spark, source_dir, "raw_extent", "raw_biomass")
    query = start_threshold_sums(
        table_stream(spark, source_dir, "raw_loss", max_files_per_trigger), base,
        th.LOSS_KEYS, th.LOSS_KEY_NAMES, schemas.SUMMED_VALUES, thresholds, available_now=True,
        complete=lambda rows, groups: summed_jobs.with_district_totals(rows, raw_extent, raw_biomass, thresholds, groups))
    query.awaitTermination()
    return read_merged(spark, base, schemas.SUMMED_VALUES)


# Daily deliveries -------------------------------------------------------------------

DAILY = schemas.struct("day date, n_rows bigint, n_tiles bigint, total_area double")


def start_daily_deliveries(deliveries: DataFrame, out_dir: str, available_now: bool = False,
                           trigger_interval: str | None = None) -> StreamingQuery:
    """Rows, distinct tiles and area delivered per UTC day.

    State keeps one partial row per (day, tile); distinct tiles per day are
    then exact counts of those rows.  After each batch, days the stream has
    moved past are published at ``<out_dir>/table`` and the newest day, still
    open, at ``<out_dir>/open``.  A late row updates its day at the next
    batch; none is dropped.
    """
    per_tile = (deliveries
                .groupBy(utc_day("loaded_at").alias("day"), "tile_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("area_raw").alias("area")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("day").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count("tile_id").cast("bigint").alias("n_tiles"),
            F.sum("area").alias("total_area"))
        # One row per day: kept in memory for the writes of this batch.
        days = days.persist()
        try:
            newest = days.agg(F.max("day")).first()[0]
            is_open = F.col("day") == F.lit(newest) if newest is not None else F.lit(False)
            overwrite_table(days.where(~is_open), out_dir + "/table", schema=DAILY)
            overwrite_table(days.where(is_open), out_dir + "/open", schema=DAILY)
        finally:
            days.unpersist()

    writer = per_tile.writeStream.outputMode("complete").foreachBatch(publish)
    return start_query(writer, out_dir + "/_checkpoint", available_now, trigger_interval)


def daily_delivery_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, tiles and area delivered per calendar day, from a stream."""
    base = output_dir(spark, out_dir, "daily-delivery-stream")
    query = start_daily_deliveries(table_stream(spark, source_dir, "raw_loss",
                                                max_files_per_trigger), base, available_now=True)
    query.awaitTermination()
    # The input is used up, so the open day is final too.
    return read_published(spark, base + "/table", DAILY).unionByName(
        read_published(spark, base + "/open", DAILY))


DAILY_DELIVERY_STREAM_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT tile_id) AS n_tiles,
       sum(area_raw) AS total_area
FROM raw_loss
GROUP BY CAST(loaded_at AS DATE)
"""

NATIONAL_LOSS_STREAM_SQL = """
SELECT l.iso AS adm0, l.year AS loss_yr, t.tcd,
       CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
       CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
FROM raw_loss l
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
GROUP BY l.iso, l.year, t.tcd
"""


# The streamed results equal the batch jobs over the whole input.
RAW_LOSS_STREAM_INGEST_SQL = quality_jobs.RAW_LOSS_INGEST_SQL
LOSS_THRESHOLD_SUMS_STREAM_SQL = summed_jobs.LOSS_THRESHOLD_SUMS_SQL
SUMMED_VALUES_INCREMENTAL_STREAM_SQL = summed_jobs.SUMMED_VALUES_BUILD_SQL
