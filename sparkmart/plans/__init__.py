"""Batch jobs. Each is called as ``job(spark, data_dir, ...)`` and returns a DataFrame.

Jobs that write tables take an ``output`` location. Without one, they do a dry run with temporary tables that
last until the application exits. The ``<job>.sql`` file next to a job's module defines its result in plain SQL.
"""
