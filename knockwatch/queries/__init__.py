"""Named queries over a data directory that stores the input tables as `<table>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that wrap a full job write
its outputs to a scratch folder. Each module has a companion `<module>_sql` with equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
