"""Predict a shipment's transit time in days, from departure to arrival."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.models.fitting import fit_and_reload
from leadline.report.logistics import DAYS_TO_DELIVERY
from leadline.sources.scratch import materialize
from leadline.warehouse.shipments import get_latest_headers

_ROUTE_COLUMNS = (
    "shipment_method",
    "shipment_type",
    "market_place",
    "freight_forwarder",
)

# The target is log-transformed, so effects are multiplicative: a slow forwarder adds a percentage, not a fixed delay.
FEATURES = {
    **{name: name for name in _ROUTE_COLUMNS},
    "lane": "concat(coalesce(shipment_method, ''), ' to ', market_place)",
}

# The transit time that the report assumes for every shipment.
FIXED_ALLOWANCE_DAYS = DAYS_TO_DELIVERY["shipped_at"] - DAYS_TO_DELIVERY["arrived_at"]


def get_departed_shipments(headers: DataFrame) -> DataFrame:
    """Return departed shipments, with ``actual_days`` populated for those that have arrived."""
    shipments = get_latest_headers(headers).where("actual_shipping_date IS NOT NULL")
    return shipments.selectExpr(
        "shipment_number",
        *_ROUTE_COLUMNS,
        "CAST(actual_shipping_date AS DATE) AS left_on",
        "CAST(actual_arrival_date AS DATE) AS arrived_on",
        "IF(arrived_on >= left_on, datediff(arrived_on, left_on), NULL) AS actual_days",
    )


def predict_transit_days(
    shipments: DataFrame, train_before: date, model_dir: str
) -> DataFrame:
    """Train on shipments that arrived before ``train_before`` and score those that departed on or after it.

    ``shipments`` is the output of ``get_departed_shipments``.
    """
    shipments = materialize(shipments, "shipments")
    arrived_df = shipments.where(
        F.col("actual_days").isNotNull() & (F.col("arrived_on") < F.lit(train_before))
    )
    # Add the fixed allowance as one pseudo-observation, so predictions fall back to it when there is no history.
    prior_df = shipments.sparkSession.sql(
        f"SELECT {FIXED_ALLOWANCE_DAYS} AS actual_days"
    )
    train_df = arrived_df.unionByName(prior_df, allowMissingColumns=True).withColumn(
        "label", F.log1p("actual_days")
    )

    estimator = LinearRegression(
        regParam=1 / train_df.count(), standardization=False, maxIter=50, tol=1e-5
    )
    model = fit_and_reload(train_df, FEATURES, estimator, model_dir)
    return model.transform(
        shipments.where(F.col("left_on") >= F.lit(train_before))
    ).select(
        "shipment_number",
        "actual_days",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days"),
    )
