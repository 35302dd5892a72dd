"""marketlens: a Spark-native engine for crypto market bars, model signals and news.

The library is a set of ``DataFrame -> DataFrame`` functions over long tables keyed by
token and time, plus jobs that chain them (``plans``) and Structured Streaming
pipelines (``streaming``).  Every heavy step is a Spark join, aggregation, window or
shuffle; Python runs only inside Arrow-batched pandas functions where a recurrence has
no built-in form.
"""

__version__ = "0.1.0"
