"""rfmlens: customer segmentation by recency, frequency and monetary value on Spark.

The library turns raw invoice lines into a scored, labelled customer table:

* ``sources``   -- declared schemas, table readers, incremental ingestion, exports.
* ``functions`` -- column expressions shared by every job (time arithmetic, money,
  quartile scores, ordered segment rules).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks: cleaning, profiling,
  customer metrics, exact and approximate quantiles, scoring, segments, snapshots.
* ``plans``     -- complete jobs over a folder of tables with the standard analysis
  parameters, plus the scheduled daily run and the incremental metric refresh.
* ``streaming`` -- Structured Streaming versions of ingestion, metrics and counts.
"""

from rfmlens.config import AnalysisWindow

__all__ = ["AnalysisWindow"]
