"""keyflow: keyed, windowed analytics on tables and streams, as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (tokens, report lines, weights, UTF-8).
* ``sources`` / ``sinks`` - text files, tables, message logs, lists.
* ``operators`` - dedupe, ordered per-key scans, time/session/count windows,
  offsets.
* ``streaming`` - Structured Streaming forms with checkpointed state.
* ``plans`` - the jobs, each a function of ``(spark, tables_folder)``.
"""

__version__ = "0.1.0"
