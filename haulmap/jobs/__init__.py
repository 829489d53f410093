"""Predefined jobs that run on a directory of input tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
