"""Batch jobs.

A job is a function ``job(spark, data_dir)`` that reads the input tables in ``data_dir`` and returns a DataFrame.
Jobs that publish tables also take ``output_dir``; without it they write to a new directory under the session's shared
checkpoint directory. Jobs are defined alongside the DataFrame transformations they use.
"""
