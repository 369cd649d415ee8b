"""Patient churn risk: the probability that a patient does not return within a horizon.

Features describe a patient's encounter history as of a date (recency,
frequency, tenure, spend, breadth of care).  Training rows take features as
of ``last date - horizon`` and label a patient as lost when no encounter
follows within the horizon; a logistic regression fitted with Spark ML then
scores every patient's features as of the last date.  A hash of the patient
id holds out a fifth of the training patients for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.session import stored

FEATURES = ["recency_days", "encounters", "active_days", "tenure_days", "total_cost", "avg_gap_days",
            "recent_encounters", "practices", "types"]
#: What the features are made of.
HISTORY = ["patient_id", "encounter_date", "practice_id", "encounter_type_code", "cost"]


def features_as_of(enc: DataFrame, as_of: Column, recent_days: int = 90) -> DataFrame:
    """Per patient with history up to ``as_of``: the model features."""
    e = enc.withColumn("_as_of", as_of).filter(F.col("encounter_date") <= F.col("_as_of"))
    as_of = F.col("_as_of")
    g = e.groupBy("patient_id", "_as_of").agg(
        F.min("encounter_date").alias("first_date"),
        F.max("encounter_date").alias("last_date"),
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("encounter_date").alias("active_days"),
        F.sum("cost").cast("double").alias("total_cost"),
        F.count_if(F.col("encounter_date") > F.date_sub(as_of, recent_days)).alias("recent_encounters"),
        F.countDistinct("practice_id").alias("practices"),
        F.countDistinct("encounter_type_code").alias("types"),
    )
    span = F.datediff("last_date", "first_date")
    return g.select(
        "patient_id", "last_date",
        F.datediff(as_of, "last_date").cast("double").alias("recency_days"),
        F.col("encounters").cast("double"), F.col("active_days").cast("double"),
        F.datediff(as_of, "first_date").cast("double").alias("tenure_days"),
        "total_cost",
        F.when(F.col("active_days") > 1, span / (F.col("active_days") - 1)).otherwise(F.lit(365.0)).alias("avg_gap_days"),
        F.col("recent_encounters").cast("double"), F.col("practices").cast("double"), F.col("types").cast("double"),
    )


def training_rows(enc: DataFrame, horizon: int = 90) -> DataFrame:
    last = enc.agg(F.max("encounter_date").alias("_last"))
    cut = F.date_sub(F.col("_last"), horizon)
    e = enc.crossJoin(F.broadcast(last))
    feats = features_as_of(e, cut)
    later = e.filter((F.col("encounter_date") > cut)).select("patient_id").distinct().withColumn("_back", F.lit(1))
    rows = feats.join(later, "patient_id", "left")
    return rows.withColumn("label", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0)).drop("_back")


def _holdout(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(5)) == 0


@dataclass
class ChurnModel:
    model: PipelineModel
    holdout_auc: float
    holdout_rows: int


def fit(enc: DataFrame, horizon: int = 90) -> ChurnModel:
    rows = stored(training_rows(enc, horizon), "churn-training")  # read once for each step of the fit
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    train = rows.filter(~_holdout(rows))
    test = rows.filter(_holdout(rows))
    model = pipe.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return ChurnModel(model, auc, test.count())


def churn_risk(enc: DataFrame, horizon: int = 90, fitted: ChurnModel | None = None) -> DataFrame:
    """Every patient's probability of not returning within ``horizon`` days after the last date.

    The history is stored first, so it is computed once for training and scoring.
    """
    enc = stored(enc.select(*HISTORY), "patient-history")
    m = fitted or fit(enc, horizon)
    last = enc.agg(F.max("encounter_date").alias("_last"))
    feats = features_as_of(enc.crossJoin(F.broadcast(last)), F.col("_last"))
    scored = m.model.transform(feats)
    p = vector_to_array("probability")[1]
    band = F.when(p >= 0.6, "HIGH").when(p >= 0.3, "MEDIUM").otherwise("LOW")
    return scored.select(
        "patient_id", "last_date", F.col("recency_days").cast("int"), F.col("encounters").cast("bigint"),
        F.col("active_days").cast("bigint"), F.col("tenure_days").cast("int"),
        F.round("total_cost", 2).alias("total_cost"), F.round(p, 4).alias("churn_probability"), band.alias("risk_band"),
    )
