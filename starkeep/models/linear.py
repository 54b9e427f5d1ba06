"""Fit a linear or logistic model on noisy columns, as a Spark ML pipeline that can score any row.

Categorical features are hashed, and L2 regularisation shrinks the weights of rare values. Numeric
features are encoded as piecewise linear within their typical range and logarithmic above it, so
large values still contribute without letting data entry errors dominate the fit.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import is_finite
from starkeep.session import run_concurrently

_NUM_HASH_FEATURES = 1 << 18
# Knots of the piecewise linear encoding, as fractions of a column's scale.
_KNOTS = (1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
_BINS_PER_DOUBLING = 8
# L2 penalty strength in equivalent rows, so rare values and small samples are regularised most.
_PRIOR_ROWS = 3
_MAX_ITERATIONS = 500


def estimate_scales(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, float]:
    """Estimate the upper bound of each column's typical range as 1.5 times its 90th percentile.

    The percentile comes from a log-scale histogram, which has at most a few thousand bins and,
    unlike a quantile sketch, does not depend on partitioning.
    """
    bin_number = F.floor(F.log2(F.col("value") + 1.0) * _BINS_PER_DOUBLING)
    histogram = (
        df.unpivot([], list(numeric_cols), "name", "value")
        .where(is_finite("value") & (F.col("value") >= 0))
        .groupBy("name", bin_number.alias("bin"))
        .agg(F.count("*").alias("size"))
        .collect()
    )
    scales = {}
    for name in numeric_cols:
        bins = sorted(row for row in histogram if row.name == name)
        cum_counts = list(accumulate(row.size for row in bins))
        p90_bin = next(
            (row.bin for row, n in zip(bins, cum_counts) if n >= 0.9 * cum_counts[-1]),
            0,
        )
        scales[name] = 1.5 * 2 ** ((p90_bin + 1) / _BINS_PER_DOUBLING)
    return scales


def fit_model(
    train_df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    logistic: bool = False,
) -> PipelineModel:
    """Fit a pipeline that predicts `label_col`.

    Falls back to the label mean if the label or all features are constant, and to 0 for empty
    input. Regression uses Huber loss without a log transform, so high-value groups are fitted
    properly while a single outlier label has bounded influence.
    """
    (row_count, label_mean, label_varies), scales = run_concurrently(
        train_df.sparkSession,
        train_df.agg(
            F.count("*"), F.avg(label_col), F.min(label_col) < F.max(label_col)
        ).first,
        lambda: estimate_scales(train_df, [*numeric_cols, label_col]),
    )
    constant_model = PipelineModel(
        [_make_column_transformer(prediction=f"{label_mean or 0}D")]
    )
    if not label_varies:
        return constant_model

    terms = _amount_terms({name: scales[name] for name in numeric_cols})
    stages = [
        _make_column_transformer(**terms),
        FeatureHasher(
            inputCols=[*categorical_cols, *terms],
            outputCol="slots",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VarianceThresholdSelector(featuresCol="slots", outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(train_df)
    if not encoder.stages[-1].selectedFeatures:
        return constant_model

    label_scale = 1.0 if logistic else scales[label_col]
    encoded_df = encoder.transform(train_df).select(
        "features", (F.col(label_col) / label_scale).alias("label")
    )
    params = {
        "regParam": _PRIOR_ROWS / row_count,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
    }
    if logistic:
        return PipelineModel(
            [*encoder.stages, LogisticRegression(**params).fit(encoded_df)]
        )
    regressor = LinearRegression(loss="huber", predictionCol="units", **params).fit(
        encoded_df
    )
    return PipelineModel(
        [
            *encoder.stages,
            regressor,
            _make_column_transformer(prediction=f"units * {label_scale!r}D"),
        ]
    )


def with_prediction(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the prediction of a `fit_model` pipeline: a probability or a non-negative value."""
    scored_df = model.transform(df)
    if "probability" in scored_df.columns:
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )
    return scored_df.select(
        *df.columns, F.greatest("prediction", F.lit(0.0)).alias(output_col)
    )


def _amount_terms(scales: dict[str, float]) -> dict[str, str]:
    terms = {}
    for name, scale in scales.items():
        is_valid = f"{name} >= 0 AND {name} < double('Infinity')"
        terms[f"{name}_unusable"] = f"IF({is_valid}, 0D, 1D)"
        terms[f"{name}_beyond"] = (
            f"IF({is_valid}, ln(greatest({name} / {scale!r}D, 1)), 0D)"
        )
        for i, knot in enumerate(_KNOTS):
            terms[f"{name}_{i}"] = (
                f"IF({is_valid}, least({name} / {scale * knot!r}D, 1), 0.5D)"
            )
    return terms


def _make_column_transformer(**columns: str) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
