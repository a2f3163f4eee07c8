"""All jobs and reports, exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables described in the README. Queries that write data use a new lake under the
session's checkpoint directory and return the output read back from it, so they never touch a lake in use.

Each module has a matching `<module>_sql.py` with equivalent DuckDB SQL, which the tests use as a reference.
"""
