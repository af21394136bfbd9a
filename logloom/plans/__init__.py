"""Predefined queries over a directory of landed tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a
job write to a new directory under ``spark.checkpoint.dir`` and return the job's output.
"""
