"""Season-based basketball statistics on Spark.

The package lands raw monthly archives, cleanses them into a silver layer,
publishes typed gold player and team tables, and answers analytical
questions over them with DataFrame operations:

* ``courtside.functions`` - column expressions (lenient casts, safe ratios,
  team codes) shared by every layer.
* ``courtside.sources`` - reading and writing the lake: raw tables, archives,
  bronze text, silver and gold Parquet.
* ``courtside.operators`` - DataFrame -> DataFrame transformations.
* ``courtside.plans`` - named jobs and reports that read a folder of raw
  tables and compose the operators.
* ``courtside.streaming`` - Structured Streaming jobs that keep tables current
  as rows arrive.
"""

__version__ = "0.1.0"
