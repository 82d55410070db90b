"""Per-leg forecasts: train on earlier months, then score and evaluate on later ones."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, least, lit, signum, when

from legwork.models.training import fit, save, split_by_time
from legwork.operators.columns import with_audit_timestamp
from legwork.plans import tables
from legwork.plans.schema import DELAY_COLUMNS, LEG_KEY
from legwork.sources.catalog import Table
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import Draft, Warehouse

logger = logging.getLogger(__name__)

# Features available as soon as a leg is scheduled. String values are categorical.
_CODE_FEATURES = {
    "f_carrier": "icao_empresa",
    "f_line": "codigo_tipo_linha",
    "f_origin": "icao_origem",
}
_LATENESS_FEATURES = {
    **_CODE_FEATURES,
    "f_origin_quarter": "concat(icao_origem, '/', hour(partida_prevista) div 6)",
    "f_hour": "string(hour(partida_prevista))",
    "f_weekday": "string(dayofweek(partida_prevista))",
}
# Cancellations are too rare to estimate hourly effects, and depend mostly on the carrier.
_CANCELLATION_FEATURES = {
    **_CODE_FEATURES,
    "f_carrier_line": "concat(icao_empresa, '/', codigo_tipo_linha)",
    "f_quarter": "string(hour(partida_prevista) div 6)",
}

# Features available after departure. Scheduled duration is numeric: hours in 15-minute steps.
_DEPARTURE_FEATURES = {
    "f_carrier": "icao_empresa",
    "f_destination": "icao_destino",
    "f_length": (
        "least(greatest((chegada_prevista - partida_prevista) div INTERVAL 15 MINUTES, 0), 72) / 4"
    ),
    "f_lateness": "string(width_bucket(atraso_partida_min, 0, 120, 4))",
}

# Larger gains and losses are mostly date errors, so they are clipped to avoid distorting the fit.
_MAX_TYPICAL_RECOVERY_MINUTES = 45
_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class RiskTarget:
    """A binary target. `happened` is the SQL label expression, NULL where it does not apply."""

    outcome: str
    happened: str
    features: Mapping[str, str]
    probability: str
    table: Table


LATE_DEPARTURE = RiskTarget(
    "late",
    "CASE WHEN voo_realizado THEN NOT partida_pontual END",
    _LATENESS_FEATURES,
    "late_probability",
    tables.LATE_DEPARTURE_SCORES,
)
CANCELLATION = RiskTarget(
    "cancelled",
    "CASE WHEN voo_realizado OR voo_cancelado THEN voo_cancelado END",
    _CANCELLATION_FEATURES,
    "cancel_probability",
    tables.CANCELLATION_SCORES,
)


def fit_risk(legs: DataFrame, target: RiskTarget) -> PipelineModel:
    """Fit a logistic regression using only categorical codes and the scheduled departure time."""
    estimator = LogisticRegression(family="binomial", maxIter=_MAX_ITERATIONS)
    label = expr(target.happened)
    return fit(
        legs, target.features, label, estimator, shrinkage=10, prior_labels=(0, 1)
    )


def score_risk(model: PipelineModel, legs: DataFrame, target: RiskTarget) -> DataFrame:
    """Add the predicted probability of the outcome. Legs need not have been flown yet."""
    probability = vector_to_array(col("probability"))[1].alias(target.probability)
    return model.transform(legs).select(*legs.columns, probability)


def fit_recovery(legs: DataFrame) -> PipelineModel:
    """Fit a linear regression of the minutes that flown legs recover after departure."""
    recovered = col("minutos_recuperados")
    limit = lit(_MAX_TYPICAL_RECOVERY_MINUTES)
    label = when(
        col("voo_realizado"), signum(recovered) * least(F.abs(recovered), limit)
    )
    estimator = LinearRegression(solver="l-bfgs", maxIter=_MAX_ITERATIONS)
    return fit(
        legs, _DEPARTURE_FEATURES, label, estimator, shrinkage=200, prior_labels=(-1, 1)
    )


def score_arrival(model: PipelineModel, legs: DataFrame) -> DataFrame:
    """Add `predicted_arr_delay` to departed legs: departure delay minus predicted recovery."""
    predicted_delay = col("atraso_partida_min") - col("prediction")
    return model.transform(legs).select(
        *legs.columns, predicted_delay.alias("predicted_arr_delay")
    )


def publish_risk(
    warehouse: Warehouse, legs: DataFrame, target: RiskTarget, cutoff: datetime
) -> DataFrame:
    """Fit, save and reload a model, then publish its test set scores and evaluation metrics."""
    train_df, test_df = split_by_time(legs, cutoff)
    model_path = save(fit_risk(train_df, target), warehouse, target.table.name)
    labelled_df = test_df.select(*LEG_KEY, expr(target.happened).alias(target.outcome))
    scored_df = score_risk(
        PipelineModel.load(model_path),
        labelled_df.filter(isnotnull(target.outcome)),
        target,
    )
    label = col(target.outcome).cast("double")
    draft = warehouse.write(
        target.table,
        scored_df,
        observed_share=avg(label),
        mean_probability=avg(target.probability),
        brier_score=avg(F.pow(col(target.probability) - label, 2)),
    )
    auc = None
    if draft.rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=target.probability)
        auc = evaluator.evaluate(warehouse.read_draft(draft).withColumn("label", label))
    return _publish(
        warehouse, draft, model_path, {**draft.metrics, "area_under_roc": auc}
    )


def publish_arrival_delay(
    warehouse: Warehouse, legs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Like `publish_risk`, but for arrival delay. The baseline assumes no time is recovered."""
    train_df, test_df = split_by_time(legs, cutoff)
    model_path = save(
        fit_recovery(train_df), warehouse, tables.ARRIVAL_DELAY_SCORES.name
    )
    flown_legs = test_df.filter("voo_realizado AND minutos_recuperados IS NOT NULL")
    departure_delay, arrival_delay = map(col, DELAY_COLUMNS)
    draft = warehouse.write(
        tables.ARRIVAL_DELAY_SCORES,
        score_arrival(
            PipelineModel.load(model_path), flown_legs.select(*LEG_KEY, *DELAY_COLUMNS)
        ),
        mean_absolute_error=avg(F.abs(col("predicted_arr_delay") - arrival_delay)),
        baseline_absolute_error=avg(F.abs(departure_delay - arrival_delay)),
    )
    return _publish(warehouse, draft, model_path, draft.metrics)


def _publish(
    warehouse: Warehouse,
    scores: Draft,
    model_path: str,
    metrics: Mapping[str, float | None],
) -> DataFrame:
    logger.info("%s: scored %d legs: %s", scores.table, scores.rows, metrics)
    metrics_df = create_literal_df(
        warehouse.spark,
        [
            (str(scores.table), model_path, scores.rows, *metric)
            for metric in metrics.items()
        ],
        "table string, model_path string, scored_legs bigint, metric string, value double",
    )
    timestamped_df = with_audit_timestamp(metrics_df.coalesce(1), "measured_at")
    warehouse.append(
        warehouse.write(tables.MODEL_METRICS, timestamped_df), [scores.table]
    )
    warehouse.replace(scores, [tables.FLIGHT_FACT])
    return warehouse.read(scores.table)
