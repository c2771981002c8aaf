"""shoplytics: Spark-native analytics for shop activity logs.

Operators are plain functions from DataFrames to DataFrames (``shoplytics.operators``);
jobs that read a folder of tables and run a complete analysis live in ``shoplytics.plans``;
incremental versions of the jobs live in ``shoplytics.streaming``.
"""

__version__ = "0.1.0"
