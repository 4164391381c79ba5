"""Logistic regression over named columns."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def fit_logistic(rows: DataFrame, columns: list[str]) -> PipelineModel | None:
    """Model of the 0/1 column ``label`` by ``columns``; None when the rows do not show both labels."""
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"),
                            LogisticRegression(regParam=0.001)]).fit(rows)


def with_score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` plus ``score``, the probability of label 1."""
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "score")
