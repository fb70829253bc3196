"""Gene-neighbourhood mining on Spark.

From profile-search hit tables and a protein database this package picks each
gene's best hit, chains nearby hit genes into cassettes, extracts the genes without
a hit in and around them, groups their sequences into families and profiles each
family by its members' annotations and neighbours. Every step is a DataFrame
function built from Spark's scans, windows, joins and aggregations.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
