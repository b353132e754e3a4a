"""Batch jobs. Each takes a SparkSession and a source and returns its result as a DataFrame.

``source`` is an input directory or a ``Sales``. Jobs that write output also take an ``output_dir``.
The ``<job>.sql`` file next to a job is a DuckDB reference query that tests compare its result with.
"""
