"""tractwise: census-survey profiles and market scores as Spark jobs.

The package turns landed survey cells (one row per geography, summary table
and cell) into per-geography socioeconomic measures and weighted
healthcare-market scores, loads the companion reference files (population
centers, ZIP-area counts, metro delineations, table shells) and keeps the
results current as new landings arrive.

Layout:

* ``functions``  column expressions: missing-value rules, rates, text keys.
* ``catalog``    the measure and score catalogs, as plain data.
* ``operators``  DataFrame -> DataFrame building blocks (current cells,
  cell matrix, measures, scores, spine).
* ``sources``    readers for delimited text, workbooks and archives.
* ``sinks``      snapshot, schema-merging and per-file reloadable writers.
* ``plans``      end-to-end jobs, each ``job(spark, base_dir, ...)``.
* ``streaming``  Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
