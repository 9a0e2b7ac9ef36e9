"""Supply/demand pricing per service area, on Spark.

Position reports from customers and contractors are assigned to areas,
counted per role, and priced; the same operators run as batch jobs over
stored history and as checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
