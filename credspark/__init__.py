"""credspark: credit-risk feature engineering and Bayesian scoring as Spark DataFrame jobs.

The package rolls loan history tables up into one feature row per applicant, bins and
screens those features, measures dependencies between them, builds applicant-hub graph
features, and fits, calibrates and evaluates naive-Bayes and Bayesian-network classifiers.
Every step is a function from DataFrames to DataFrames whose row-scaled work runs on Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
