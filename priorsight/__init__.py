"""priorsight: service-level analytics for prior-authorization requests on Spark.

A provider asks a payer to approve a procedure; the payer must answer within
72 hours, or 24 when the request is expedited.  This package cleans the
request feed and its dimensions, checks their quality, tracks every request
against its deadline, builds payer, procedure and weekly summaries and a
watchlist, keeps them current from a stream of request snapshots, and trains
and applies models that estimate approval chances and likely denial reasons.

Everything is expressed with DataFrames, Structured Streaming and pyspark.ml
so that the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
