"""Text enrichment learned on the cluster with Spark MLlib.

Sentiment: a logistic regression over hashed TF-IDF features of title and comment, trained on
reviews whose star rating states the sentiment (4-5 positive, 1-2 negative) and applied to
every review. Topics: bisecting k-means over the weighted words of all texts. Both fit with distributed
aggregations; the driver only holds model coefficients. Training reads its texts many times, so their
words are split and counted once and stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackflow.operators.ranking import first_per_group
from feedbackflow.session import store

TOKEN_PATTERN = r"[^\p{L}\p{M}\p{N}']+"
NOT_BLANK = r"[^\s\x1C-\x1F\x85\p{Z}]"
TEXT_COLS = ("review_title", "review_comment")


def _text(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    parts = [F.coalesce(F.col(c), F.lit("")) for c in cols]
    return df.withColumn("_text", F.lower(F.concat_ws(" ", *parts)))


def sentiment_labels(cleaned: DataFrame) -> DataFrame:
    """Training labels from the stars: 1.0 for 4-5, 0.0 for 1-2; 3 and unrated are unlabeled."""
    r = F.col("review_rating")
    return cleaned.withColumn("label", F.when(r >= 4, 1.0).when(r <= 2, 0.0))


def sentiment_words(num_features: int = 1 << 16) -> PipelineModel:
    """Tokenize and hash term counts. Nothing is learned here."""
    return PipelineModel([
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN,
                       minTokenLength=2),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)])


def sentiment_pipeline(reg: float = 0.01, max_iter: int = 15) -> Pipeline:
    """Weight term counts by IDF and fit a weighted logistic regression."""
    return Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=max_iter, weightCol="_weight"),
    ])


def _learned(counted: DataFrame, **params) -> PipelineModel:
    """Fit on the rows with a label. Classes are weighted inversely to their frequency, so the
    abundant positive reviews do not drown the negative ones."""
    labeled = sentiment_labels(counted).filter(F.col("label").isNotNull()).select("label", "_tf")
    # One number (the positive share) is read back; MLlib's training closures must not hold
    # query plans, so it enters the weights as a literal.
    share = labeled.agg(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    weighted = labeled.withColumn(
        "_weight", F.when(F.col("label") == 1.0, F.lit(0.5 / share))
        .otherwise(F.lit(0.5 / (1 - share))))
    return sentiment_pipeline(**params).fit(weighted)


def _labeled_texts(scored: DataFrame, cols: list[str]) -> DataFrame:
    p = vector_to_array("probability")[1]
    return scored.select(
        *cols, F.when(F.col("prediction") == 1.0, "positive").otherwise("negative").alias("sentiment"),
        p.alias("positive_probability"))


def fit_sentiment(cleaned: DataFrame, text_cols: tuple[str, ...] = TEXT_COLS,
                  num_features: int = 1 << 16, **params) -> PipelineModel:
    """Fit on labeled reviews, for use on other texts with ``apply_sentiment``."""
    words = sentiment_words(num_features)
    counted = store(words.transform(_text(cleaned, text_cols)).select("review_rating", "_tf"),
                    "sentiment_words")
    return PipelineModel([words, _learned(counted, **params)])


def apply_sentiment(cleaned: DataFrame, model: PipelineModel,
                    text_cols: tuple[str, ...] = TEXT_COLS) -> DataFrame:
    """Every review, all its columns kept, with ``sentiment`` ('positive' or 'negative') and
    the positive probability."""
    return _labeled_texts(model.transform(_text(cleaned, text_cols)), cleaned.columns)


def review_sentiment(cleaned: DataFrame, text_cols: tuple[str, ...] = TEXT_COLS,
                     num_features: int = 1 << 16, **params) -> DataFrame:
    """Fit the sentiment model on the labeled reviews and score every review."""
    counted = store(sentiment_words(num_features).transform(_text(cleaned, text_cols)).select(
        *cleaned.columns, "_tf"), "sentiment_words")
    return _labeled_texts(_learned(counted, **params).transform(counted), cleaned.columns)


def topic_words(num_features: int = 1 << 15) -> PipelineModel:
    """The words of each text, and their hashed counts. No word is left out for being rare or short."""
    return PipelineModel([
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=num_features)])


def topic_pipeline(k: int = 8, max_iter: int = 20, seed: int = 7) -> Pipeline:
    """Group texts by their words: counts weighted by rarity and scaled to length 1, then bisecting
    k-means, whose groups stay large. Every iteration reads the counts of all texts."""
    return Pipeline(stages=[
        IDF(inputCol="_counts", outputCol="_weighted"),
        Normalizer(inputCol="_weighted", outputCol="_scaled"),
        BisectingKMeans(featuresCol="_scaled", predictionCol="_topic", k=k,
                        maxIter=max_iter, seed=seed)])


def with_topics(docs: DataFrame, text_col: str = "text", num_features: int = 1 << 15,
                keep_words: bool = False, **params) -> DataFrame:
    """``docs`` with the ``topic`` of each text and, if asked for, its ``_words``. Equal texts get equal
    topics; a text without a letter or number has neither."""
    lowered = docs.withColumn("_text", F.lower(F.coalesce(text_col, F.lit(""))))
    has_words = F.col("_text").rlike(r"[\p{L}\p{N}]")
    words = [F.when(has_words, F.col("_words")).alias("_words")] if keep_words else []
    counted = store(topic_words(num_features).transform(lowered).select(
        *docs.columns, *words, has_words.alias("_worded"), "_counts"), "topic_words")
    returned = [*docs.columns, *(["_words"] if keep_words else [])]
    training = counted.filter("_worded").select("_counts")
    if training.isEmpty():
        return counted.select(*returned, F.lit(None).cast("int").alias("topic"))
    return topic_pipeline(**params).fit(training).transform(counted).select(
        *returned, F.when(F.col("_worded"), F.col("_topic")).alias("topic"))


def assign_topics(docs: DataFrame, n_terms: int = 8, **params) -> tuple[DataFrame, DataFrame]:
    """Learn topics from all of ``docs`` (``source, doc_id, text``) and return (topic of each
    document, each topic's most frequent words)."""
    scored = with_topics(docs, keep_words=True, **params).drop("text")
    counts = scored.select("topic", F.explode("_words").alias("term")).groupBy("topic", "term").count()
    top = first_per_group(counts, ["topic"], [F.desc("count"), F.asc("term")], n_terms)
    terms = top.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t")).select(
        "topic", F.col("_t.term").alias("terms"))
    return scored.drop("_words"), terms


def enrich_feedback(feedback: DataFrame) -> DataFrame:
    """Add ``sentiment``, learned from the rated reviews among the rows, and ``topic``, learned
    from all texts. Rows whose title and text are both blank have no sentiment."""
    cols = ("title", "text")
    rated = feedback.withColumn("review_rating", F.when(F.col("source") == "review", F.col("rating")))
    shown = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in cols]).rlike(NOT_BLANK)
    return with_topics(review_sentiment(rated, cols).select(
        *feedback.columns, F.when(shown, F.col("sentiment")).alias("sentiment"))).select(
        *feedback.columns, "sentiment", "topic")
