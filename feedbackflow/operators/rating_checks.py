"""Reviews whose stars contradict their own words."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackflow.operators.enrichment import NOT_BLANK, TOKEN_PATTERN
from feedbackflow.session import pin

FOLDS = 5
MIN_GAP = 2.0
MIDDLE_RATING = 3.0


def word_features(num_features: int = 1 << 16) -> Pipeline:
    """Which words a text holds, scaled to length 1. Ratings play no part in it."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=TOKEN_PATTERN),
        HashingTF(inputCol="_words", outputCol="_held", numFeatures=num_features, binary=True),
        Normalizer(inputCol="_held", outputCol="features")])


def text_ratings(cleaned: DataFrame, folds: int = FOLDS, reg: float = 0.0003,
                 max_iter: int = 20) -> DataFrame:
    """``review_id, product_sku, review_rating, text_rating`` of each review with 1 to 5 stars and a text.

    Texts are dealt to ``folds`` by their content, and a ridge regression trained on the other folds
    rates each one. So neither a review's own stars nor those of a copy have a part in its text
    rating, and copies get the same one. Without any other text the rating is the middle one.
    Rounding hides the order in which Spark adds numbers up."""
    title, comment = (F.coalesce(F.col(c), F.lit("")) for c in ("review_title", "review_comment"))
    rated = cleaned.filter(F.col("review_rating").between(1, 5)
                           & F.concat(title, comment).rlike(NOT_BLANK)).select(
        "review_id", "product_sku", "review_rating", F.lower(F.concat_ws("\n", title, comment)).alias("_text"),
        F.pmod(F.xxhash64(title, comment), F.lit(folds)).cast("int").alias("_fold"))
    worded = pin(word_features().fit(rated).transform(rated).drop("_text", "_words", "_held"))
    used = [row["_fold"] for row in worded.select("_fold").distinct().collect()]
    learner = LinearRegression(labelCol="review_rating", regParam=reg, maxIter=max_iter,
                               standardization=False)
    scored, rating = worded, F.lit(MIDDLE_RATING)
    for fold in used if len(used) > 1 else ():
        guess = f"_rating_{fold}"
        model = learner.copy({learner.predictionCol: guess}).fit(worded.filter(F.col("_fold") != fold))
        scored = model.transform(scored)
        rating = F.when(F.col("_fold") == fold, F.col(guess)).otherwise(rating)
    return scored.select("review_id", "product_sku", "review_rating",
                         F.round(F.least(F.greatest(rating, F.lit(1.0)), F.lit(5.0)), 4).alias("text_rating"))


def contradicting_ratings(cleaned: DataFrame, min_gap: float = MIN_GAP, **params) -> DataFrame:
    """Text ratings with ``contradicts``: whether the stars lie ``min_gap`` or more away."""
    gap = F.abs(F.col("text_rating") - F.col("review_rating"))
    return text_ratings(cleaned, **params).withColumn("contradicts", gap >= min_gap)
