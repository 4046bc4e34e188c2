"""Named reports, each of which connects operators and jobs to their input tables.

Every public function takes a SparkSession and ``data`` (a directory of Parquet tables or a warehouse) and returns a
DataFrame. Reports that write output also take ``out``, which defaults to a new directory under the cluster's shared
directory. The ``sql`` directory holds equivalent DuckDB queries that the tests use as reference implementations.
"""
