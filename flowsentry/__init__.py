"""flowsentry: intrusion detection on network-flow data with PySpark.

The package reads and validates flow records (tables, raw CSV lines and a
live message log), cleans their labels, encodes features, trains and compares
MLlib classifiers, reports detection quality as tables and scores live
streams with a saved model bundle.

Layout:
    sources    readers for flow tables, CSV lines and the message log
    functions  column expressions (label cleaning, typed parsing, keyed
               sampling, wire format)
    operators  DataFrame-in / DataFrame-out building blocks
    plans      jobs over a data directory of tables: each takes
               ``(spark, data_dir)`` and returns a DataFrame
    streaming  Structured Streaming detectors, sinks and stream reports
"""

__version__ = "0.1.0"
