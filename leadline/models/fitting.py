"""Train a linear model on hashed features, save it and reload it for scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame

from leadline.functions.sql import alias_expressions
from leadline.sources.versions import Versions

# Feature hashing needs no vendor or forwarder vocabulary, so the model has a fixed size and handles unseen values.
NUM_HASHED_FEATURES = 2**15


def fit_and_reload(
    train_df: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel:
    """Fit ``estimator`` on SQL-defined features, save the model as a new version in ``model_dir`` and reload it.

    The saved pipeline includes the feature transformations, so every consumer scores raw rows the same way.
    """
    feature_exprs = {
        f"feature_{name}": expression for name, expression in features.items()
    }
    pipeline = Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {', '.join(alias_expressions(feature_exprs))} FROM __THIS__"
            ),
            FeatureHasher(
                inputCols=list(feature_exprs),
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            estimator,
        ]
    )
    with Versions(train_df.sparkSession, model_dir).writing() as path:
        pipeline.fit(train_df).save(path)
    return PipelineModel.load(path)
