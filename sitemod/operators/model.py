"""The class-weighted boosted-tree site classifier, as an MLlib pipeline.

The stored model is a ``PipelineModel`` whose first stage turns the 40 named
model inputs into a vector (null -> 0.0), so the folder alone suffices to
score: no scaler or column list lives beside it.

Settings: logistic loss, positives weighted by the class ratio, at least 58
sites per leaf, a feature fraction of 0.9013 drawn per node, a row fraction
of 0.3887 per tree and seed 42.  MLlib grows trees by depth and gives its
first tree full weight, so tree count, depth and step size are our own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.schema import MODEL_INPUTS
from sitemod.session import path_exists

GBT_SETTINGS = {
    "lossType": "logistic",
    "maxIter": 30,
    "stepSize": 0.1,
    "maxDepth": 5,
    "minInstancesPerNode": 58,
    "subsamplingRate": 0.38868086017497033,
    "featureSubsetStrategy": "0.9013039159121444",
    "seed": 42,
}

_VECTOR_INPUT = "__model_inputs"


def _input_stage(inputs: list[str]) -> SQLTransformer:
    cols = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0.0) AS `__in_{i}`" for i, c in enumerate(inputs))
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def classifier_pipeline(inputs: list[str] = MODEL_INPUTS, weight_col: str = "weight", **overrides) -> Pipeline:
    settings = {**GBT_SETTINGS, **overrides}
    assembler = VectorAssembler(
        inputCols=[f"__in_{i}" for i in range(len(inputs))], outputCol=_VECTOR_INPUT, handleInvalid="keep"
    )
    gbt = GBTClassifier(featuresCol=_VECTOR_INPUT, labelCol="label", weightCol=weight_col, **settings)
    return Pipeline(stages=[_input_stage(inputs), assembler, gbt])


def train_classifier(training: DataFrame, inputs: list[str] = MODEL_INPUTS, partitions: int = 8, **overrides) -> PipelineModel:
    """Fit on rows carrying the model inputs, ``label`` (0/1) and ``weight``.

    Row sampling depends on the order of rows and partitions, so both are fixed first: the same
    rows and seed give the same model under any shuffle settings. Inputs are rounded for the
    same reason, as sums over partitions differ in their last digits. ``partitions`` is the
    caller's choice for larger training tables; another number gives another sample.
    """
    rounded = {c: F.round(F.col(c).cast("double"), 9) for c in inputs}
    order = sorted(training.columns)
    training = training.withColumns(rounded).repartition(partitions, *order).sortWithinPartitions(*order)
    data = training.withColumn("label", F.col("label").cast("double")).withColumn(
        "weight", F.col("weight").cast("double")
    )
    return classifier_pipeline(inputs, **overrides).fit(data)


def score(model: PipelineModel, sites: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability of each row as ``score``, with no threshold; ``keep`` columns pass through."""
    out = model.transform(sites)
    return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("score"))


def save_model(model: PipelineModel, path: str) -> None:
    """Write the fitted pipeline to ``path``, replacing an older model there."""
    model.write().overwrite().save(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; any other problem with a model shows when it is loaded."""
    return path_exists(spark, path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def area_under_roc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """ROC AUC of a score column against a 0/1 label, computed on the cluster."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double")))
