"""placestat: student job-placement analytics on Apache Spark.

The package loads folders of messy placement spreadsheets, cleans and
validates their rows, merges them into keyed tables of students, offers and
programme memberships, and reports placement rates, salary distributions,
programme impact, rankings, searches, audits and exports.  Every job is a
DataFrame plan, so it runs unchanged from a laptop to a large cluster.
"""

from placestat.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
