"""Named jobs over a folder of tables.

Each job is a function of ``(spark, root)``, where ``root`` is a folder
holding ``ratings.parquet``, ``movies.parquet``, ``links.parquet`` and
``lookup_requests.parquet``, and returns a DataFrame. Jobs that write take
a fresh run folder under the session's shared folder; their ``*_job``
variants take an explicit output folder and an ``overwrite`` flag. Most
jobs are lazy; those that fit models, compute exact cutoffs or write outputs
do that work before returning and say so.

Next to a job that has an exact answer sits its reference SQL (a constant
ending in ``_SQL``), written for DuckDB over the same raw tables registered
under their own names. The tests run both and compare.
"""
