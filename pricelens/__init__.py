"""Sales-pricing analytics on Spark.

The package cleans raw order-line exports, derives discount and deal-size
features, profiles the data, scores deals with linear or fitted MLlib models,
evaluates stored predictions and prices whole order books by sweeping the
discount. Every job is a DataFrame plan, so Spark partitions and shuffles the
work; only fitted statistics and model parameters reach the driver.

Layout:

* ``sources``   - declared table schemas, CSV and Parquet sinks, model storage
* ``functions`` - column expressions (text, numbers, dates, phones, hashing)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` - incremental cleaning, upserts and daily bookings
"""

__version__ = "0.1.1"
