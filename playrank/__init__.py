"""playrank: collaborative-filtering recommendations for member/game play logs on Spark.

The library is a set of DataFrame-in, DataFrame-out operators:

* ``playrank.sources``   - read the interaction export (CSV or text lines), guarded table writes,
  SQL views.
* ``playrank.functions`` - column expressions shared by the operators (behaviour filters,
  log-scaled hours, capping, the portable hash split, histogram binning).
* ``playrank.operators`` - preparation (filters, id dictionaries, split), profiling, data
  quality, approximate sketches, factor-model training and scoring, top-N recommendation,
  evaluation, session telemetry and content features.
* ``playrank.streaming`` - Structured Streaming jobs over the interaction log and the session
  telemetry.
* ``playrank.plans``     - the resumable end-to-end batch job.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
