"""Positive-review classifier over summary text.

A review is positive when it has four or five stars. Features are hashed
word and word-pair counts weighted by IDF, and the model is Spark ML's
logistic regression; hashing keeps the feature space fixed, so no vocabulary
is gathered on the driver and training is a distributed aggregate over the
rows. Reviews whose id is a multiple of five are held out and never seen in
training; predictions use summary text only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans.tables import review_rows

HOLDOUT_MODULUS = 5


def labelled_reviews(rows: DataFrame) -> DataFrame:
    """One row per review id with a summary and a 1-5 score; ids with two different scores are left out."""
    per_id = rows.groupBy("review_id").agg(
        F.min("score").alias("_lo"), F.max("score").alias("_hi"),
        F.min(F.when(F.col("score").isNotNull(), F.col("summary"))).alias("summary"))
    return (per_id.where((F.col("_lo") == F.col("_hi")) & F.col("_lo").between(1, 5) & F.col("summary").isNotNull())
                  .select("review_id", "summary", (F.col("_lo") >= 4).cast("double").alias("label")))


def split_holdout(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = F.pmod(F.col("review_id"), F.lit(HOLDOUT_MODULUS)) == 0
    return labelled.where(~held), labelled.where(held)


def summary_pipeline(num_features: int = 1 << 18, reg_param: float = 0.02) -> Pipeline:
    tokens = RegexTokenizer(inputCol="summary", outputCol="words", pattern=r"[\p{L}\p{N}+&]+|[!?]",
                            gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="word_pairs")
    joined = SQLTransformer(statement="SELECT *, concat(words, word_pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=reg_param,
                            elasticNetParam=0.0)
    return Pipeline(stages=[tokens, pairs, joined, tf, idf, lr])


def train_summary_model(train: DataFrame) -> PipelineModel:
    return summary_pipeline().fit(train)


def predict_positive(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id, predicted_positive and p_positive (>= 0.5 exactly when predicted)."""
    scored = model.transform(reviews.select("review_id", "summary"))
    p = vector_to_array("probability")[1]
    return scored.select("review_id", (p >= 0.5).alias("predicted_positive"), p.alias("p_positive"))


def summary_positive_predictions(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(predictions on held-out ids, training rows, held-out labelled rows)."""
    train, held = split_holdout(labelled_reviews(rows))
    model = train_summary_model(train)
    return predict_positive(model, held), train, held


def holdout_quality(predictions: DataFrame, train: DataFrame, held: DataFrame) -> DataFrame:
    """One row: held-out accuracy and the accuracy of always predicting the training majority."""
    majority_positive = bool(train.agg(F.avg("label") >= 0.5).first()[0])
    scored = predictions.join(held.select("review_id", "label"), "review_id")
    truth = F.col("label") == 1.0
    return scored.agg(F.avg((F.col("predicted_positive") == truth).cast("double")).alias("accuracy"),
                      F.avg((F.lit(majority_positive) == truth).cast("double")).alias("majority_baseline"),
                      F.count(F.lit(1)).alias("held_out"))


def summary_positive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, _, _ = summary_positive_predictions(review_rows(spark, tables_dir))
    return predictions


def summary_positive_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, train, held = summary_positive_predictions(review_rows(spark, tables_dir))
    return holdout_quality(predictions, train, held)
