"""Whole jobs over a folder of landed tables.

Each job takes ``(spark, tables)`` where ``tables`` is a folder holding
``order_lines.parquet``, ``settlements.parquet``, ``cost_catalog.parquet``,
``cost_edits.parquet`` and ``live_sessions.parquet``, and returns a DataFrame.
Jobs that write (report bundles, exports) put their output in a fresh folder
under the session's shared checkpoint folder unless given one.

Reference SQL for a job, where SQL can state its result, sits in ``plans/sql``
as ``<job>.sql`` over views named like the tables; the tests run it in DuckDB
and compare.
"""
