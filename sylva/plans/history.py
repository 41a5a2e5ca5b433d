"""The history of the published indicators as validity intervals.

Every load is a complete version of its indicator.  Of loads that hold a key with
the same value one after another, the history keeps one row: the value, when it
became valid and when it ceased to be.  The rows open at a moment are the version
in force then.

The table keeps an indicator's open and closed rows in partitions of their own.  A
later load reads and replaces the open ones and adds those it closes; what was
closed before is neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import schemas
from sylva.operators.store import STORE_KEY
from sylva.plans.common import output_dir, tables
from sylva.sources.versions import VersionedTable

HISTORY = schemas.struct("indicator_id int, iso string, boundary string, thresh int, year int, iso_and_subnat string, "
                         "valid_from timestamp, valid_to timestamp, value double")


def validity_rows(values: DataFrame, steps: DataFrame) -> DataFrame:
    """Join runs of equal values over successive loads into intervals.

    ``values`` holds the key, ``step``, ``since`` and ``value``, each key once per step; ``steps`` holds
    ``indicator_id``, ``step`` and ``next_at``, when the load after that step came.
    """
    in_order = Window.partitionBy(*STORE_KEY).orderBy("step")
    goes_on = (F.lag("step").over(in_order) == F.col("step") - 1) & F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    runs = (values.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_order))
            .groupBy(*STORE_KEY, "_run").agg(F.min("since").alias("valid_from"), F.max("step").alias("step"),
                                       F.first("value").alias("value")))
    ends = steps.select(F.col("indicator_id").alias("_id"), F.col("step").alias("_step"), F.col("next_at").alias("valid_to"))
    return runs.join(ends, F.col("indicator_id").eqNullSafe(F.col("_id")) & (F.col("step") == F.col("_step"))).select(
        *HISTORY.names)


class IndicatorHistory:
    """The stored history, and the loads it has taken in."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(
            spark, path, T.StructType([*HISTORY.fields, T.StructField("part", T.StringType())]), "part")

    def read(self) -> DataFrame:
        return self.table.read().drop("part")

    def add(self, loads: DataFrame) -> None:
        """Take in the loads that the history lacks; those it has are passed over.

        All of them become visible at once.  A load older than one taken in before is an error, since
        intervals closed in between would be wrong.
        """
        base = self.table.version()
        # One row per load: a handful for each indicator.
        found = loads.select("indicator_id", F.unix_micros("loaded_at")).distinct().collect()
        known = {int(i): [int(t) for t in times.split(",")] for i, times in base.notes.items()}
        steps, notes = [], {}
        for indicator in sorted({i for i, _ in found}):
            before = known.get(indicator, [])
            new = sorted({t for i, t in found if i == indicator} - set(before))
            if not new:
                continue
            if before and new[0] < before[-1]:
                raise ValueError(f"indicator {indicator} has a load older than the newest in its history")
            # Step 0 is the version in force before these loads.
            steps += [(indicator, k, t, n) for k, (t, n) in enumerate(zip([0, *new], [*new, None]))]
            notes[str(indicator)] = ",".join(map(str, [*before, *new]))
        if not steps:
            return
        order = self.spark.createDataFrame(steps, "indicator_id int, step int, at bigint, next bigint").select(
            "indicator_id", "step", F.timestamp_micros("at").alias("at"), F.timestamp_micros("next").alias("next_at"))
        times = order.where("step > 0").select(F.col("indicator_id").alias("_id"), "step", "at")
        values = (loads.join(times, (F.col("indicator_id") == F.col("_id")) & (F.col("loaded_at") == F.col("at")))
                  .groupBy(*STORE_KEY, "step").agg(F.first("at").alias("since"), F.max("value").alias("value")))
        open_parts = [f"{i}-open" for i in notes]
        in_force = self.table.rows_of(base, open_parts).select(
            *STORE_KEY, F.lit(0).alias("step"), F.col("valid_from").alias("since"), "value")
        rows = validity_rows(values.unionByName(in_force), order)
        part = F.concat(F.col("indicator_id").cast("string"), F.when(F.col("valid_to").isNull(), "-open").otherwise("-closed"))
        self.table.replace(rows.withColumn("part", part), parts=open_parts, base=base, notes=notes)


def indicator_store_history(spark: SparkSession, source_dir: str, history_path: str | None = None) -> DataFrame:
    """Keep every published version of the indicators, with the times it was valid."""
    (loads,) = tables(spark, source_dir, "indicator_loads")
    history = IndicatorHistory(spark, output_dir(spark, history_path, "indicator-history"))
    history.add(loads)
    return history.read()


INDICATOR_STORE_HISTORY_SQL = """
WITH loads AS (
  SELECT indicator_id, loaded_at, row_number() OVER w AS step, lead(loaded_at) OVER w AS next_at
  FROM (SELECT DISTINCT indicator_id, loaded_at FROM indicator_loads)
  WINDOW w AS (PARTITION BY indicator_id ORDER BY loaded_at)),
vals AS (
  SELECT v.indicator_id, iso, boundary, thresh, year, iso_and_subnat, v.loaded_at, step, next_at, max(value) AS value
  FROM indicator_loads v JOIN loads l ON v.indicator_id = l.indicator_id AND v.loaded_at = l.loaded_at
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(step) OVER k = step - 1 AND lag(value) OVER k IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS new
  FROM vals WINDOW k AS (PARTITION BY indicator_id, iso, boundary, thresh, year, iso_and_subnat ORDER BY step)),
runs AS (
  SELECT *, sum(new) OVER (PARTITION BY indicator_id, iso, boundary, thresh, year, iso_and_subnat ORDER BY step) AS run
  FROM marked)
SELECT indicator_id, iso, boundary, thresh, year, iso_and_subnat, min(loaded_at) AS valid_from,
       last(next_at ORDER BY step) AS valid_to, first(value ORDER BY step) AS value
FROM runs GROUP BY indicator_id, iso, boundary, thresh, year, iso_and_subnat, run
"""
