"""Runnable jobs and reports over a folder of tables.

Each ``run_*`` function takes ``(spark, tables)``, where ``tables`` is the
folder holding one Parquet dataset per table, plus keyword settings, and
returns a lazy DataFrame. Module constants ending in ``_SQL`` state the same
result in plain SQL over views named like the tables; the tests compare the
two.
"""
