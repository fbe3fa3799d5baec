"""Post language learned from labelled posts (multinomial naive Bayes over word terms)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.functions.text import TERM_PATTERN

LANGUAGES = ("en", "es", "de")


def _label() -> F.Column:
    c = F.col("language")
    return F.when(c == LANGUAGES[0], 0.0).when(c == LANGUAGES[1], 1.0).when(c == LANGUAGES[2], 2.0)


def fit_language_model(posts: DataFrame, features: int = 1 << 18, smoothing: float = 1.0) -> PipelineModel:
    """Train on posts labelled en, es or de. Terms are lower-cased letter/digit runs, so case
    and padding of a body do not matter; the model holds 3 x ``features`` weights."""
    labelled = posts.filter(F.col("language").isin(*LANGUAGES)).select(F.coalesce("body", F.lit("")).alias("body"), _label().alias("label"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="_terms", pattern=TERM_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=features),
        NaiveBayes(featuresCol="_features", labelCol="label", modelType="multinomial", smoothing=smoothing),
    ])
    return pipeline.fit(labelled)


def predict_language(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(id, language) for every given post."""
    scored = model.transform(posts.select("id", F.coalesce("body", F.lit("")).alias("body")))
    names = F.array(*[F.lit(x) for x in LANGUAGES])
    return scored.select("id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("language"))


def detect_missing_languages(posts: DataFrame) -> DataFrame:
    """Predict a language for every post whose language is NULL or ''."""
    model = fit_language_model(posts)
    unlabelled = posts.filter(F.col("language").isNull() | (F.col("language") == ""))
    return predict_language(model, unlabelled)
