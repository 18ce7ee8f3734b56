"""martforge: turn a raw marketplace extract into clean operational tables and a star schema.

The library is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), table readers and writers (``sources``), the cleaning and
warehouse plans that chain them (``plans``), streaming variants of the cleaning steps
(``streaming``) and ready-to-run jobs that take a SparkSession and a folder of raw
Parquet tables (``jobs``).
"""

__version__ = "0.1.0"
