"""Fake-review text classification on Apache Spark.

The package turns a landing folder of labelled review files into partitioned
tables, numbers and splits reviews reproducibly, cleans their text into terms,
builds TF-IDF features, trains and evaluates a logistic-regression classifier,
and audits the predictions that earlier training runs logged.

Everything is expressed with the DataFrame, SQL, MLlib and Structured Streaming
APIs so that Catalyst plans the work and executors carry it out.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
