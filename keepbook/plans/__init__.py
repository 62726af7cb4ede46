"""Batch jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write tables also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that read scored accounts accept a ``scored_source``, such as a
nightly run's output directory, and default to the external model's scores. The ``sql`` directory
holds equivalent reference queries for the tests.
"""
