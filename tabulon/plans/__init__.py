"""Named jobs and reports, with one package per domain.

Functions that take `(spark, tables_dir)` are queries over a data directory. Queries expressible in SQL have a
`.sql` file of the same name alongside them. The other public functions are jobs that read and write paths, and
DataFrame transformations shared by jobs, queries and streams.
"""
