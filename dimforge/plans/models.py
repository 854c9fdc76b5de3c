"""Predictive models trained with Spark ML on warehouse tables.

Both are logistic regressions in a Spark ML pipeline: feature preparation is declared as
DataFrame expressions and transformers, training runs distributed over the partitions of
the training table, and scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.keys import dense_keys
from dimforge.operators.versions import join_as_of


def _numeric(c: str, log: bool = False) -> F.Column:
    v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.log1p(F.greatest(v, F.lit(0.0))) if log else v


def trade_features(trades: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Attributes known when a trade is created, plus its owner's tier at that date."""
    t = trades.withColumn("_create_date", F.to_date("create_ts"))
    t = join_as_of(t, dim_customer, {"customer_id": "customer_id"}, "_create_date", {"tier": "_tier"})
    return t.select(
        "trade_id", "status", F.coalesce("type", F.lit("unknown")).alias("type"),
        F.coalesce(F.col("cash_flag").cast("double"), F.lit(0.0)).alias("cash"),
        _numeric("quantity", log=True).alias("log_qty"),
        _numeric("bid_price", log=True).alias("log_bid"),
        F.coalesce(F.hour("create_ts"), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.dayofweek("create_ts"), F.lit(0)).cast("string").alias("weekday"),
        F.coalesce(F.col("_tier").cast("string"), F.lit("none")).alias("tier"))


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[*idx, ohe, asm, lr])


def trade_cancellation_scores(train_trades: DataFrame, score_trades: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Probability that a trade ends canceled, trained on trades with a final status."""
    train = trade_features(train_trades.where(F.col("status").isin("Completed", "Canceled")), dim_customer)
    train = train.withColumn("label", (F.col("status") == "Canceled").cast("double"))
    model = _pipeline(["type", "hour", "weekday", "tier"], ["cash", "log_qty", "log_bid"], "label").fit(train)
    scored = model.transform(trade_features(score_trades, dim_customer))
    return scored.select("trade_id", vector_to_array("probability")[1].alias("p_cancel"))


PROSPECT_NUMERIC = ["income", "number_cars", "number_children", "age", "credit_rating", "number_credit_cards",
                    "net_worth"]
PROSPECT_CATEGORICAL = ["gender", "marital_status", "own_or_rent_flag"]


def prospect_features(prospects: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.upper(F.col(c)), F.lit("none")).alias(c) for c in PROSPECT_CATEGORICAL]
    nums = [_numeric(c, log=c in ("income", "net_worth")).alias(c) for c in PROSPECT_NUMERIC]
    present = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in PROSPECT_NUMERIC]
    return prospects.select("agency_id", "is_customer", *cols, *nums, *present)


def prospect_conversion_scores(prospects: DataFrame) -> DataFrame:
    """Score every agency on the list by its likeness to prospects who became customers;
    ``rank`` 1 is the most promising prospect that is not yet a customer.

    The list is dealt into halves by a checksum of the agency, and each half is scored by a model
    of the other, so no prospect's own outcome is part of its score."""
    feats = prospect_features(prospects).withColumn("label", F.col("is_customer").cast("double"))
    numeric = PROSPECT_NUMERIC + [f"{c}_missing" for c in PROSPECT_NUMERIC]
    half = F.crc32(F.coalesce("agency_id", F.lit(""))) % 2
    halves = [_pipeline(PROSPECT_CATEGORICAL, numeric, "label").fit(feats.where(half != k)).transform(feats.where(half == k))
              for k in (0, 1)]
    scored = halves[0].unionByName(halves[1]).select("agency_id", "is_customer",
                                                     vector_to_array("probability")[1].alias("p_customer"))
    open_ones = scored.where(~F.col("is_customer")).withColumn("_falling", -F.col("p_customer"))
    ranked = dense_keys(open_ones, ["_falling", "agency_id"], "rank").drop("_falling")
    return scored.where("is_customer").withColumn("rank", F.lit(None).cast("bigint")).unionByName(ranked)
