"""Training and persistence for the linear models.

Delays and cancellations are well described by additive effects of carrier, airport and time. Such
models need only one weighted row per feature combination, so legs are aggregated once and the
optimiser iterates over a table that scales with the schedule rather than with traffic. Categorical
codes are hashed: no vocabulary is collected, and a NULL or unseen code adds no learned effect.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from legwork.functions.times import timestamp_literal
from legwork.sources.frames import materialize, create_literal_df
from legwork.sources.warehouse import Warehouse

_NUM_HASHED_FEATURES = 2**16


def split_by_time(legs: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split legs by scheduled departure into train (before `cutoff`) and test (at or after)."""
    before_cutoff = col("partida_prevista") < timestamp_literal(cutoff)
    return legs.filter(before_cutoff), legs.filter(~before_cutoff)


def fit(
    legs: DataFrame,
    features: Mapping[str, str],
    label: Column,
    estimator: Estimator,
    shrinkage: float,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit a ridge-penalised estimator on the legs whose label is not NULL.

    `features` are SQL expressions stored in the model, which prevents training-serving skew. The
    `shrinkage` penalty does not scale with the data, so only rare codes shrink towards the mean.
    One featureless row per value in `prior_labels` keeps the fit well defined on any input.
    """
    spark = legs.sparkSession
    expressions = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
    sql_transformer = SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    aggregated = materialize(
        sql_transformer.transform(legs)
        .groupBy(*features, label.cast("double").alias("label"))
        .agg(count(label).alias("weight"))
        .filter("weight > 0"),
        legs=F.sum("weight"),
    )
    prior_df = create_literal_df(
        spark, [(value, 1) for value in prior_labels], "label double, weight bigint"
    )
    train_df = aggregated.rows.unionByName(
        prior_df.coalesce(1), allowMissingColumns=True
    )
    reg_param = shrinkage / ((aggregated.metrics["legs"] or 0) + len(prior_labels))
    estimator.setParams(weightCol="weight", regParam=reg_param, standardization=False)
    return PipelineModel(
        [sql_transformer, hasher, estimator.fit(hasher.transform(train_df))]
    )


def save(model: PipelineModel, warehouse: Warehouse, name: str) -> str:
    """Save a new version of the named model and return its path for `PipelineModel.load`."""
    path = f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
    model.write().session(warehouse.spark).save(path)
    return path
