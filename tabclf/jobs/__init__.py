"""Ready-to-run jobs. Each takes a ``SparkSession`` and the folder holding the Parquet tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write durable output put it
under ``spark.checkpoint.dir`` (see ``tabclf.storage``)."""
