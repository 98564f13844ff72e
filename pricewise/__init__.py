"""pricewise: a daily house-price feed taken through to governed predictions on Spark.

The package turns a daily raw feed of house rows into layered tables (raw, features,
warehouse, published scores), trains linear price models on rolling date windows, keeps a
ledger of every training run, promotes a challenger only when it clearly beats the champion,
and publishes scores as tables, stored SQL views, JDBC rows, CSV and Parquet.  A small
three-class classifier job rounds it off.

Everything is expressed with DataFrames, Spark SQL and MLlib:

- ``functions``  column expressions (derived features, target transforms, linear formulas)
- ``sources``    readers and writers (Parquet tables, CSV, JDBC, exports, the snapshot)
- ``operators``  DataFrame -> DataFrame building blocks (keyed writes, samplers, day
                 arithmetic, model fitting, ledger queries)
- ``plans``      jobs that chain operators over a warehouse or a folder of source tables
- ``streaming``  Structured Streaming versions of the keyed raw and feature loads
"""

__version__ = "0.1.0"
