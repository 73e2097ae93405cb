"""Weekly sales regression: train on early weeks, persist the model, score later weeks.

Sales scale with the list price and with how strongly an outlet (and an item) sells, so
the features are the price, per-outlet and per-item sales-to-price ratios learned from the
training weeks only (target encodings), their product (the expected sales), and the
numeric report columns.  A linear regression (Spark ML, normal-equation solver: one
distributed aggregation pass) weighs them.  Encodings are aggregations and joins;
training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import known
from ..operators.joins import attach
from ..sources.tables import sales
from ..workspace import fresh_dir

NUMERIC = ["price", "outlet_ratio", "item_ratio", "expected", "visibility_f", "weight_f", "opened_year_f"]


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("sales").isNotNull() & ~F.isnan("sales"))


def fit_encodings(train: DataFrame) -> dict[str, DataFrame]:
    """Per-outlet and per-item tables learned from training rows only: the mean
    sales-to-price ratio of each outlet, each item's ratio relative to its outlets, and
    each item's typical price (to stand in for invalid prices)."""
    priced = train.where((F.col("mrp") > 0) & ~F.isnan("mrp")).withColumn("_ratio", F.col("sales") / F.col("mrp"))
    outlet = priced.groupBy("outlet_id").agg(F.avg("_ratio").alias("outlet_ratio"))
    rel = attach(priced, outlet, ["outlet_id"], how="inner")
    item = rel.groupBy("item_id").agg(
        F.avg(F.try_divide("_ratio", "outlet_ratio")).alias("item_ratio"),
        F.percentile_approx("mrp", 0.5).alias("item_price"),
    )
    overall = priced.agg(F.avg("_ratio").alias("ratio"), F.percentile_approx("mrp", 0.5).alias("price"))
    return {"outlet": outlet, "item": item, "overall": overall}


def featurize(df: DataFrame, enc: dict[str, DataFrame]) -> DataFrame:
    """Add the model's numeric features; every feature is non-NULL."""
    # Table-wide ratio and price: one-row table, used as scalar subqueries.
    g_ratio = enc["overall"].select("ratio").scalar()
    g_price = enc["overall"].select("price").scalar()
    out = attach(df, enc["outlet"], ["outlet_id"], how="left")
    out = attach(out, enc["item"], ["item_id"], how="left")
    price = F.when((F.col("mrp") > 0) & ~F.isnan("mrp"), F.col("mrp")).otherwise(F.coalesce(F.col("item_price"), g_price))
    out = (
        out.withColumn("price", F.coalesce(price, g_price, F.lit(0.0)))
        .withColumn("outlet_ratio", F.coalesce(F.col("outlet_ratio"), g_ratio, F.lit(0.0)))
        .withColumn("item_ratio", F.coalesce("item_ratio", F.lit(1.0)))
        .withColumn("expected", F.col("price") * F.col("outlet_ratio") * F.col("item_ratio"))
        .withColumn("visibility_f", F.coalesce(known("visibility"), F.lit(0.0)))
        .withColumn("weight_f", F.coalesce(known("item_weight"), F.lit(0.0)))
        .withColumn("opened_year_f", F.coalesce(F.col("opened_year").cast("double"), F.lit(0.0)))
    )
    return out


def build_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=NUMERIC, outputCol="features", handleInvalid="keep")
    regression = LinearRegression(
        featuresCol="features", labelCol="sales", predictionCol="prediction", solver="normal"
    )
    return Pipeline(stages=[assembler, regression])


def train_and_save(train: DataFrame, model_dir: str) -> None:
    """Fit encodings and the model on ``train`` and save both under ``model_dir``."""
    enc = fit_encodings(train)
    for name, table in enc.items():
        table.write.mode("overwrite").parquet(f"{model_dir}/encodings/{name}")
    spark = train.sparkSession
    saved = {name: spark.read.parquet(f"{model_dir}/encodings/{name}") for name in enc}
    model = build_pipeline().fit(featurize(train, saved))
    model.write().overwrite().save(f"{model_dir}/pipeline")


def load_and_score(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Score ``rows`` with the model saved in ``model_dir``; adds ``predicted_sales``."""
    enc = {name: spark.read.parquet(f"{model_dir}/encodings/{name}") for name in ("outlet", "item", "overall")}
    model = PipelineModel.load(f"{model_dir}/pipeline")
    scored = model.transform(featurize(rows, enc))
    return scored.withColumn("predicted_sales", F.coalesce(F.col("prediction"), F.col("expected")))


def sales_regression_model(
    spark: SparkSession,
    source_dir: str,
    split: _dt.date | str = _dt.date(2024, 7, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on weeks before ``split``, persist the model, and score the weeks from
    ``split`` on: one row per test row with its prediction."""
    split = split if isinstance(split, _dt.date) else _dt.date.fromisoformat(str(split))
    df = _labelled(sales(spark, source_dir))
    train = df.where(F.col("week_start") < F.lit(split))
    test = df.where(F.col("week_start") >= F.lit(split))
    model_dir = model_dir or fresh_dir(spark, "sales_model")
    train_and_save(train, model_dir)
    scored = load_and_score(spark, test, model_dir)
    return scored.select("item_id", "outlet_id", "week_start", "load_id", "sales", "predicted_sales")


def baseline_rmse_ratio(spark: SparkSession, source_dir: str, scored: DataFrame, split=_dt.date(2024, 7, 1)) -> float:
    """RMSE of ``scored`` divided by that of predicting each outlet type's mean training
    sales (the overall mean for unseen types).  Below 1 means better than the baseline."""
    df = _labelled(sales(spark, source_dir))
    train = df.where(F.col("week_start") < F.lit(split))
    test = df.where(F.col("week_start") >= F.lit(split))
    means = train.groupBy("outlet_type").agg(F.avg("sales").alias("_m"))
    overall = train.select(F.avg("sales")).scalar()
    base = attach(test, means, ["outlet_type"], how="left").select(
        F.sqrt(F.avg(F.pow(F.col("sales") - F.coalesce("_m", overall), 2))).alias("b")
    ).first()["b"]
    model = scored.select(F.sqrt(F.avg(F.pow(F.col("sales") - F.col("predicted_sales"), 2)))).first()[0]
    return float(model) / float(base)
