"""Propensity scoring for binary outcomes, using logistic regression on categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from tallybook.functions.numbers import sum_counts
from tallybook.ledger.books import Books
from tallybook.ledger.profiles import filter_phone_contacts, user_address_links
from tallybook.operators.reshape import union_all
from tallybook.storage.scratch import materialize, temporary_folder

_HASHED_FEATURES = 1 << 14
# L2 regularization, expressed as the precision of a zero-mean prior. Its effect shrinks as the training set grows.
_PRIOR_PRECISION = 2.0


def with_contact_flags(
    books: Books, df: DataFrame, contacts: DataFrame, address_links: DataFrame
) -> DataFrame:
    """Add ``has_phone`` and ``has_address`` to subscriptions. Users with contact details tend to retain better."""
    contact_flags = union_all(
        [
            filter_phone_contacts(contacts).select(
                "user_id", lit(True).alias("has_phone")
            ),
            user_address_links(address_links).select(
                "user_id", lit(True).alias("has_address")
            ),
        ]
    )
    flag_columns = ("has_phone", "has_address")
    user_flags = contact_flags.groupBy("user_id").agg(
        *(bool_or(flag).alias(flag) for flag in flag_columns)
    )
    return books.joins.by_user(df, user_flags).withColumns(
        {flag: col(flag).isNotNull() for flag in flag_columns}
    )


def bucketize(value: Column, bounds: Sequence[int]) -> Column:
    """Return the bucket index of ``value``: the number of ``bounds`` less than or equal to it."""
    return sum((value >= bound).cast("int") for bound in bounds)


def score(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a model on ``training_df`` and add ``score``, the probability that ``label`` is true, to ``scoring_df``.

    Examples with identical features and label are aggregated, and their counts are used as sample
    weights, so the solver's iterations never rescan the full training table.
    """
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="_features",
        numFeatures=_HASHED_FEATURES,
    )
    counts = training_df.groupBy(
        *features, col(label).cast("double").alias("_label")
    ).count()
    with temporary_folder(training_df.sparkSession, "propensity") as temp_dir:
        weighted_examples = materialize(counts, temp_dir / "cells")
        total, positives = weighted_examples.agg(
            sum_counts("count"), sum_counts("count", col("_label") == 1)
        ).first()
        if positives in (0, total):
            return scoring_df.withColumn("score", lit((positives + 1) / (total + 2)))

        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            regParam=_PRIOR_PRECISION / total,
            standardization=False,
            tol=1e-4,
        )
        # Save and reload the model to drop its training summary. The summary references the session, which
        # Spark 4.1 cannot serialize to tasks once an ``Observation`` has been used in it.
        regression.fit(hasher.transform(weighted_examples)).save(
            str(temp_dir / "model")
        )
        model = LogisticRegressionModel.load(str(temp_dir / "model"))
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
