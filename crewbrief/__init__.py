"""crewbrief: reconcile railway master data and run crew briefing workflows on Spark.

The library is a set of DataFrame operators grouped by concern:

* ``sources``   - decoding landed payloads (JSON snapshot pages, SOAP work-order
  replies, LMS replies, XML settings documents) and encoding outbound messages.
* ``functions`` - column expressions (strict integer parsing, transliteration,
  login stems, wire formats, request signing).
* ``operators`` - keyed merges, key and login allocation, registries, order
  resolution, grading, status history and reports.
* ``plans``     - end-to-end runs (master sync, assignment, grading) that write
  the next version of each table.
* ``streaming`` - Structured Streaming jobs for the three feeds.
* ``jobs``      - one function per named job taking ``(spark, root)``, where
  ``root`` is the folder holding the input tables as ``<name>.parquet``.
"""

__all__ = ["jobs"]
