"""corpusflow: audit and repair large Python source corpora with Spark.

Every operator is a function from DataFrames to DataFrames.  Python source is
parsed once per file on the executors (``operators.facts.parse_sources``);
everything else is built-in Spark SQL: joins, windows, array functions and
aggregates, so Catalyst and adaptive execution pick the physical plan.
"""

__version__ = "0.1.0"
