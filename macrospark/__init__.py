"""macrospark: recipe and macronutrient analytics on Apache Spark.

The package cleans a messy recipe extract under three policies (impute, trim,
skip), computes per-diet and per-cuisine statistics, maintains versioned
document collections through keyed upserts (in batch or as CSV snapshots land),
and answers filtered, paginated recipe searches. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's built-in expressions.
"""

from macrospark.schema import MACROS

__all__ = ["MACROS"]
