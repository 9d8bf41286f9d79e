"""Airline on-time analytics on Spark.

``sources`` turn raw deliveries (CSV lines, ZIP archives, topic records,
saved text results) into DataFrames; ``functions`` are the column expressions
they use; ``operators`` compute the answers (traffic, delay means and
rankings, best flights, trips, distribution fits); ``sinks`` store results
(keyed serving tables, per-batch outputs, topics, text); ``plans`` and
``streaming`` are the end-to-end batch and streaming jobs.
"""
