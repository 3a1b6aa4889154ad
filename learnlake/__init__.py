"""Spark-native learning analytics: bronze CSV drops to silver history and gold reports.

The package is organised by role:

* ``functions`` – column expressions (date parsing, file-name rules, report numbers).
* ``sources``   – readers and writers (bronze tables, CSV, manifests, serving tables, lake views).
* ``operators`` – DataFrame-to-DataFrame building blocks (dedup, numbering, history, joins, metrics).
* ``plans``     – the silver, gold and report tables composed from operators.
* ``streaming`` – Structured Streaming ingestion of arriving files.
* ``jobs``      – runnable jobs taking ``(spark, data_dir)``; each reads the raw tables in ``data_dir``.
"""

__version__ = "0.1.0"
