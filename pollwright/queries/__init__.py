"""Built-in queries over a data directory. Each is a function taking ``(spark, data_dir)``.

The queries apply the library's operators and jobs to the tables in ``pollwright.schemas``. Output
is written to a new directory under ``spark.checkpoint.dir`` unless ``output`` is specified.
The ``*_sql`` modules reimplement many of the queries in DuckDB SQL as an independent check.
"""
