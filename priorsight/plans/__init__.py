"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Every ``run_*`` function takes ``(spark, data_dir)`` and composes the
operators of :mod:`priorsight.operators`, :mod:`priorsight.ml` and
:mod:`priorsight.streaming`.  Beside most jobs sits an ``*_SQL`` constant: the
same result stated in plain SQL over views named after the source tables,
used by the test-suite as an independent statement of what the job returns.
"""
