"""Built-in jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs, and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs with deterministic results have a plain SQL reference implementation
in an adjacent ``.sql`` file of the same name, and the tests validate the job against it.
"""
