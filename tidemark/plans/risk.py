"""Reversal risk: how likely a settled transaction is to be reversed, from what was known when it was made.

Each transaction is scored by a logistic regression that was fitted on earlier
transactions only, as a model in use would be: the history is cut into periods
of about equal size, and each period is scored by a model of all those before
it. Features are built with Spark ML transformers and the model is fitted with
Spark's distributed optimiser, so training scales with the table like any
other aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_label
from tidemark.plans.common import read_table

CATEGORICAL = ["type_label", "channel_label", "receiver", "age_known"]
NUMERIC = ["log_amount", "failed_attempts_f", "log_age", "created_hour"]
CREATED = "transaction_createdat_local"


def reversal_features(settled: DataFrame) -> DataFrame:
    """Model inputs of each transaction; unknown values are categories of their own or neutral numbers."""
    def log(col: str):
        return F.log1p(F.greatest(F.coalesce(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return settled.select(
        "*",
        F.coalesce(normalized_label("txntype"), F.lit("NONE")).alias("type_label"),
        F.coalesce(normalized_label("transactionchannel"), F.lit("NONE")).alias("channel_label"),
        F.coalesce(F.col("receiver_known").cast("string"), F.lit("NONE")).alias("receiver"),
        F.col("wallet_age_days").isNotNull().cast("string").alias("age_known"),
        log("txn_amount").alias("log_amount"), log("wallet_age_days").alias("log_age"),
        F.col("failed_attempts").cast("double").alias("failed_attempts_f"),
        F.hour(CREATED).cast("double").alias("created_hour"))


def reversal_pipeline(categorical: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC, reg_param: float = 0.001) -> Pipeline:
    """Untrained model over the named features; categories that training lacks count as one more category."""
    indexers = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, *[f"{c}_oh" for c in categorical]], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[indexers, encoder, assembler, scaler, model])


def fit_reversal_model(settled: DataFrame, pipeline: Pipeline | None = None) -> PipelineModel:
    """The model of the given transactions, labelled by whether they were reversed."""
    labelled = reversal_features(settled).withColumn("label", F.col("isreversedflag").cast("double"))
    return (pipeline or reversal_pipeline()).fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with their probability of reversal."""
    scored = model.transform(reversal_features(rows)).withColumn("reversal_score", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "reversal_score")


def scores_from_the_past(settled: DataFrame, periods: int = 4, pipeline: Pipeline | None = None) -> DataFrame:
    """Every transaction with the score of a model that saw earlier periods only.

    The score is NULL in the first period, which has nothing before it. Rows
    created at the same time are in the same period.
    """
    shares = [i / periods for i in range(1, periods)]
    cuts = sorted(set(settled.agg(F.percentile_approx(CREATED, shares)).first()[0] or []))
    starts = [F.lit(c.isoformat(sep=" ")).cast("timestamp_ntz") for c in cuts]
    out = settled.where(F.col(CREATED) < starts[0]) if starts else settled
    out = out.withColumn("reversal_score", F.lit(None).cast("double"))
    for i, start in enumerate(starts):
        past, period = settled.where(F.col(CREATED) < start), settled.where(F.col(CREATED) >= start)
        if i + 1 < len(starts):
            period = period.where(F.col(CREATED) < starts[i + 1])
        known = not past.isEmpty()
        out = out.union(score(fit_reversal_model(past, pipeline), period) if known
                        else period.withColumn("reversal_score", F.lit(None).cast("double")))
    return out


def reversal_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every settled transaction with a model of the transactions before its period."""
    return scores_from_the_past(read_table(spark, tables_dir, "settled_transactions")).select(
        "txndetailsid", "walletdetailsid", CREATED, "txntype", "transactionchannel", "txn_amount", "reversal_score")
