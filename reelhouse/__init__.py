"""reelhouse: a Spark-native movie-activity warehouse.

Raw rating and tag logs, a title catalogue with external links, title-database
extracts and JSON detail documents go in; a star schema with a movie-by-month
fact table, a movie dimension and a month dimension comes out, together with
coverage and integrity reports. Every step is a DataFrame transformation, so
Catalyst plans it and Spark runs it on a laptop or a cluster alike.

Layout:
    functions   column expressions (casts, calendar, text rules)
    sources     readers and writers for raw files, Parquet tables and exports
    operators   DataFrame -> DataFrame building blocks of the warehouse
    plans       end-to-end jobs and table-level entry points
    streaming   the continuously maintained fact table
"""

__version__ = "0.1.0"
