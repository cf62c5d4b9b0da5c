"""Built-in jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is the root of a ``Warehouse``. All other parameters are optional keyword arguments.
Jobs that write data take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each module has a ``_sql`` counterpart with reference queries in DuckDB SQL. The tests compare the
results of the two; no job depends on that SQL.
"""
