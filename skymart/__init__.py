"""A flight on-time performance warehouse and its analytics on Apache Spark."""
