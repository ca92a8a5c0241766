"""bugsight: defect analytics over source-code metric tables, on Spark.

The library profiles and cleans tables of per-method code metrics, joins them
with commit metadata, parses raw CSV exports, evaluates stored model scores,
builds name and metric features and trains a random forest that predicts
which methods carry defects.  Every operator is a DataFrame transformation;
only small aggregates and model parameters reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
