"""Batch jobs.

Every job takes ``(spark, data_dir)``, reads its tables from that directory and returns its result.
Jobs that also write files take an ``output_dir``, which defaults to a new directory under the
cluster's shared checkpoint directory. The ``*_sql`` modules contain the DuckDB reference queries
that the tests compare job results against.
"""
