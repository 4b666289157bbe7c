"""Jobs for a deployment that loads many repositories weekly from an issue tracker's REST API.

Every job takes a SparkSession and the input table directory (see :mod:`tideweir.tracker.tables`) and
returns a DataFrame. Jobs that write data accept a ``location``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``.sql`` file named after a job defines its expected result in plain
SQL, which the tests compare with the job's output.
"""
