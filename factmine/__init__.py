"""factmine: star-schema ETL, OLAP reports, profiling, mining and model jobs on PySpark.

Sub-packages:

- ``sources``   readers and writers (Parquet tables, CSV, JSON weight files, XML, JDBC).
- ``functions`` Column-expression helpers (vector arithmetic, activations, parsing).
- ``operators`` DataFrame -> DataFrame operators that know nothing about any table.
- ``plans``     jobs that bind the operators to concrete tables, one function per report.
- ``streaming`` Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
