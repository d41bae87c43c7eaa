"""Batch jobs. Each takes a SparkSession and an input directory and returns its result.

Jobs that write output also take ``out_dir``, the root directory of a ``TableStore``. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
