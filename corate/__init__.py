"""corate: rating prediction and similarity analytics on Spark DataFrames.

Given user-business star ratings, corate builds user and business profiles,
computes cosine and Jaccard similarities, predicts held-out ratings with
user-neighbourhood, item-neighbourhood and ALS factorisation models, and scores
the predictions by RMSE.  Every operator takes and returns DataFrames, so the
work stays distributed and Catalyst plans it end to end.

Subpackages:
    sources    reading the rating tables, raw rating text files and writing CSV sinks
    functions  column expressions shared by the operators
    operators  ratings statistics, similarities, neighbourhood and factorisation models
    plans      whole queries and batch jobs over a folder of tables
    streaming  the rating change stream: ingestion, daily rollups, merges
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
