"""End-to-end jobs. Each reads its input tables from ``data_dir`` and returns a DataFrame.

Jobs that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` hold plain SQL reference implementations for the tests.
"""
