"""trendhouse: a Spark-native warehouse for daily trending-video snapshots.

Raw CSV exports and polled API envelopes are conformed into one observation
table (Silver), checked by a quality gate, enriched with category names and
rolled up into daily, channel and category analytics (Gold). Every operator
is a DataFrame function; jobs in :mod:`trendhouse.plans` wire them together,
and :mod:`trendhouse.streaming` runs the same logic incrementally.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
