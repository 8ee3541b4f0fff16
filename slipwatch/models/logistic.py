"""Logistic regression over named column expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, rint, zeroifnull

from slipwatch.session import checkpoint

# L2 regularization keeps coefficients finite on small datasets and weakens as the data grows.
_L2_PENALTY = 1.0


def fit_probability(
    train_df: DataFrame, label: str, features: Mapping[str, Column]
) -> Column:
    """Fit a model for a boolean ``label`` and return its probability as an expression over ``features``.

    Examples whose features match to two decimals are aggregated into one weighted row, so each
    solver iteration scans a much smaller table. Null features are treated as 0 and unlabelled
    examples are ignored. If either class is missing, the smoothed base rate is returned.
    """
    feature_cols = {
        name: zeroifnull(value.cast("double")) for name, value in features.items()
    }
    rounded_cols = [
        (rint(value * 100) / 100).alias(name) for name, value in feature_cols.items()
    ]
    labelled = train_df.filter(col(label).isNotNull())
    weighted = checkpoint(
        labelled.groupBy(col(label).cast("int").alias("label"), *rounded_cols).count()
    )
    class_counts = dict(weighted.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (total + 2))

    estimator = LogisticRegression(
        weightCol="count", regParam=_L2_PENALTY / total, tol=1e-5
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(weighted))
    terms = (
        float(coef) * value
        for coef, value in zip(model.coefficients, feature_cols.values())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
