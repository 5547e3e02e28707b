"""wordloom: text extraction for PySpark.

Turns free text in tables and streams into rows you can query: named
entities, dictionary matches, token-sequence patterns, dependency-graph
patterns and subject-verb-object relations.  Every operator is a stateless
DataFrame transformation ``f(df, ...) -> DataFrame`` built from Spark's own
expressions, so the same call works in batch, in Structured Streaming and,
through :mod:`wordloom.functions.sql`, from SQL text.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (UDF bodies) to executors by value, so
# jobs run even where the package is not installed on the workers.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
