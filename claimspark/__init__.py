"""Spark-native analytics for Medicare provider billing extracts.

The package ingests paginated API pulls and CSV drops of CMS Part A and Part B
payment summaries, keeps each claim year at its newest complete extract, checks
column contracts and data quality, stages typed tables and builds provider,
procedure and peer-benchmark marts. Every operator is a DataFrame transformation
that Catalyst plans; the ``plans`` modules wire them into jobs that read a folder
of tables and return (and store) their result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
