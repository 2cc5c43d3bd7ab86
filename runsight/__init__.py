"""runsight: pipeline-health analytics on Spark.

Turns a warehouse's query log into staged runs, classified incidents, per-model
health marts, reports and a lexical incident search, as DataFrame and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
