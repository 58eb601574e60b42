"""Jobs over a data directory of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs lazily and
returns a DataFrame; nothing is collected to the driver except bounded
metadata (class dictionaries, fitted models).
"""
