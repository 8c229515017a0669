"""tabclf: tabular feature preparation, binary classification, model selection and
evaluation, expressed as Spark DataFrame jobs.

The package is organised by the kind of work:

* ``sources``   - reading and writing tables (Parquet, delimited text) with declared schemas
* ``functions`` - column expressions (keyed hashes, text statistics, logistic scoring, ratios)
* ``operators`` - DataFrame -> DataFrame operators (encoding, scaling, splits, metrics, sketches)
* ``plans``     - multi-step plans built on Spark ML (fitting, cross-validation, recipes, workflows)
* ``streaming`` - Structured Streaming versions of ingestion, dictionaries, counters and scoring
* ``jobs``      - ready-to-run jobs over a folder of Parquet tables, one function per job
"""

__version__ = "0.1.0"
