"""feedspark: quality checks, standardisation and analytics of landed public
transport schedule feeds, written with Spark DataFrames.

Entry points live in :mod:`feedspark.plans` (batch jobs taking a Spark
session and the folder of landed member tables) and
:mod:`feedspark.streaming` (incremental jobs over newly landed feeds).
"""

__version__ = "0.1.0"
