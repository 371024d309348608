"""Logistic regression classifier shared by all recommendations and predictions.

Feature hashing keeps the model size fixed regardless of the number of departments or people, and null or unseen
values need no special handling.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from accessgov.sources.workspace import cached

_NUM_HASH_FEATURES = 1 << 14
_MAX_ITERATIONS = 30

# Each task sends a model-sized gradient on every iteration, so smaller partitions are not worth the overhead.
_EXAMPLES_PER_TASK = 20_000

# Precision of the Gaussian prior on each weight (L2 regularization). Weights of rare feature values shrink towards
# zero, while those of frequent values follow the data.
_PRIOR_PRECISION = 3.0


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a hashed ``features`` vector. Numeric columns are used as is; strings and booleans are categorical."""
    input_cols = {f"feature_{name}": column for name, column in features.items()}
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)


def with_token_features(df: DataFrame, tokens: Column) -> DataFrame:
    """Add a hashed binary ``features`` vector indicating which strings are present in the ``tokens`` array."""
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(df.withColumn("tokens", tokens)).drop("tokens")


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, num_classes: int
) -> DataFrame:
    """Train on ``features`` and a zero-based ``label``, then add a ``probabilities`` array to ``scoring_df``.

    If the training data has fewer than two classes, every row gets the Laplace-smoothed class priors.
    """
    with cached(train_df.select(col("label").cast("int"), "features")) as examples:
        class_counts = dict(examples.groupBy("label").count().collect())
        num_rows = sum(class_counts.values())
        if len(class_counts) < 2:
            priors = [
                (class_counts.get(label, 0) + 1) / (num_rows + num_classes)
                for label in range(num_classes)
            ]
            return scoring_df.withColumn("probabilities", lit(priors))
        lr = LogisticRegression(
            regParam=_PRIOR_PRECISION / num_rows,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        model = lr.fit(examples.coalesce(math.ceil(num_rows / _EXAMPLES_PER_TASK)))
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability").alias("probabilities")
    )
