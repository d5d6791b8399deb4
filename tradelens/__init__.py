"""tradelens: sales, margin and inventory analytics for restaurant chains and
consumer-goods distributors, built on Spark SQL and Structured Streaming.

Every model is a function from DataFrames to a DataFrame; only the modules in
``tradelens.sources``, ``tradelens.plans.jobs`` and ``tradelens.streaming``
read or write storage.
"""

__version__ = "0.1.0"
