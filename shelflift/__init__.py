"""Retail campaign warehouse and analytics on Apache Spark.

The API has two layers. Transformations take and return DataFrames. Jobs take a session and the source table
directory, ``job(spark, source_dir, **options)``, and connect transformations to stored tables.
"""

__version__ = "0.1.0"
