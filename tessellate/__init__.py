"""tessellate: batch analytics operators and jobs on Spark SQL and MLlib.

Every operator is a plain function from DataFrames (and column names) to a
DataFrame, built from Spark built-in expressions so that Catalyst can prune,
push down and plan it. The jobs in :mod:`tessellate.plans` bind those
operators to concrete tables; :mod:`tessellate.streaming` holds the
incremental, restartable versions of a few of them.
"""

__version__ = "0.1.0"
