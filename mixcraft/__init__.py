"""mixcraft: tabular data science and marketing-mix analysis on Spark DataFrames.

Every operator takes and returns Spark DataFrames (or small driver-side
summaries bounded by the number of columns), so the work is partitioned and
shuffled by Spark and scales with the cluster.

Subpackages
-----------
sources    scans, sinks, catalog tables, layout-checked unions, fingerprints
functions  column expressions: text cleaning, dates, bins, hashing, statistics
operators  cleaning, validation, profiling, time-series features, splits,
           feature transformers, models, evaluation and attribution
plans      end-to-end jobs bound to named input tables
streaming  incremental (Structured Streaming) loads
"""

__version__ = "0.1.0"
