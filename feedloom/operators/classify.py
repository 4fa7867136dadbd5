"""Placeholder-artist classifier: learn from names which artist entries are not real artists.

Spark ML pipeline: word tokens and character 3-grams of the lower-cased name are hashed into a
sparse vector and a logistic regression is trained on labelled rows outside a held-out fifth
(``artist_id % 5 == 0``). Training is distributed (L-BFGS over partitions). ``balance``
up-weights the rare class by the class ratio to that power; it is 0 by default because the
placeholder words are strong evidence and re-weighting pushes ordinary names over the threshold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array


def _features(num_features: int) -> list:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", toLowercase=True)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", toLowercase=True)
    grams = NGram(n=3, inputCol="chars", outputCol="grams")
    tf_words = HashingTF(inputCol="words", outputCol="f_words", numFeatures=num_features)
    tf_grams = HashingTF(inputCol="grams", outputCol="f_grams", numFeatures=num_features)
    return [words, chars, grams, tf_words, tf_grams,
            VectorAssembler(inputCols=["f_words", "f_grams"], outputCol="features")]


def placeholder_artist_classifier(artist: DataFrame, num_features: int = 1 << 14,
                                  holdout_mod: int = 5, balance: float = 0.0,
                                  reg: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Returns (predictions, held-out metrics).

    predictions: artist_id, p_actual (probability of a real artist), predicted_actual.
    metrics: precision and recall of the placeholder class on held-out labelled rows.
    """
    data = artist.select("artist_id", F.coalesce(F.col("name"), F.lit("")).alias("text"),
                         F.col("is_actual_artist").cast("double").alias("label"))
    held_out = (F.col("artist_id") % holdout_mod) == 0
    train = data.where(~held_out & F.col("label").isNotNull())
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == label, F.lit((total / (len(counts) * n)) ** balance)).otherwise(weight)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=30,
                            regParam=reg)
    model = Pipeline(stages=_features(num_features) + [lr]).fit(train.withColumn("weight", weight))
    scored = model.transform(data).withColumn("p_actual", F.get(vector_to_array("probability"), 1))
    predictions = scored.select("artist_id", F.col("p_actual").cast("double"),
                                (F.col("p_actual") >= 0.5).cast("int").alias("predicted_actual"))
    test = scored.where(held_out & F.col("label").isNotNull()).select(
        (F.col("label") == 0).alias("truth"), (F.col("p_actual") < 0.5).alias("guess"))
    metrics = test.agg(
        F.try_divide(F.count_if(F.col("truth") & F.col("guess")), F.count_if("guess")).alias("precision"),
        F.try_divide(F.count_if(F.col("truth") & F.col("guess")), F.count_if("truth")).alias("recall"))
    return predictions, metrics
