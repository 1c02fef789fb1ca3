"""ecolens: developer-ecosystem analytics on Spark.

Turns hourly archives of public code-hosting events into event, actor and
repo tables; counts developers per ecosystem; ranks repositories with five
scoring methods; and analyses the repo co-development graph (PageRank,
communities, components, shortest paths). Every job is a DataFrame plan, so
Catalyst and AQE choose the physical strategy.

Layout:
    functions/  column expressions shared by the jobs (JSON paths, marks)
    sources/    table readers, archive readers and file sinks
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      whole jobs that read a table folder and return a result
    streaming/  Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
