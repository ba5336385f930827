"""tidemark: click-stream analytics on Spark DataFrames, SQL and Structured Streaming.

Raw click records (Kafka-shaped rows), comma-separated click lines, archived JSON
lines and free text come in; windowed page views, exact and approximate unique
visitors, rankings, late-data handling, quality reports, day-bucketed archives and
word counts come out.  Every job is a plain DataFrame plan, so the same code runs on a
laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "sinks"]
