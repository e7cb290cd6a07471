"""Real-estate analytics on Spark DataFrames.

Listing search and ranking, market indicators, lead queues, per-visitor
viewing history, dashboards and the validated, idempotent batch and
streaming loads that keep the underlying tables current.
"""

__version__ = "0.1.0"
