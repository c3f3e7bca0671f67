"""tradeflow: spot-market trade analytics on Spark.

The package turns raw exchange data (catalog replies, feed frames, the trade
topic) into an enriched trade store, labels and scores trades with a Spark
MLlib random forest, and answers the monitoring queries of a trade dashboard.
Everything is expressed with DataFrames, Spark SQL functions, MLlib and
Structured Streaming, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   -- readers and writers for the raw tables, stores and files
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``streaming`` -- Structured Streaming jobs built from the same operators
* ``plans``     -- complete jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
