"""Scoring streams of new applications with fitted models.

The loan jobs have no streaming state: every fitted scorer (naive Bayes, network tables,
calibration curves) is either a projection or a join with a model-sized table, so it
applies unchanged to a streaming DataFrame read with ``spark.readStream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credspark.operators.naive_bayes import NaiveBayesModel
from credspark.plans.models import encode


def naive_bayes_stream(spark: SparkSession, model_table_folder: str, schema,
                       model: NaiveBayesModel) -> DataFrame:
    """Streaming scores of model-table rows arriving as Parquet files in a folder."""
    rows = spark.readStream.schema(schema).parquet(model_table_folder)
    return model.score(encode(rows))
