"""sylva: forest-loss indicators as Spark jobs.

The library turns regional forest measurements (tree-cover loss, year-2000
extent and biomass, collected per country, region, district and canopy
density) into cumulative threshold tables and a long table of numbered
indicators.  Everything runs as DataFrame plans: one scan per raw table for
any number of density thresholds, broadcast joins only for bounded dimension
tables, and distributed writes at the edges.

Layout:

* ``sylva.sources``   -- declared schemas, table readers and sinks.
* ``sylva.functions`` -- reusable column expressions.
* ``sylva.operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``sylva.plans``     -- end-to-end jobs ``(spark, source_dir, ...)``.
* ``sylva.streaming`` -- Structured Streaming variants of the loss jobs.
"""

__version__ = "0.1.0"
