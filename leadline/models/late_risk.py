"""Predict the probability that a newly placed order line will miss its planned delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.history.vendors import add_on_time_flag
from leadline.models.fitting import fit_and_reload
from leadline.operators.picking import first_per_key
from leadline.sources.scratch import materialize
from leadline.warehouse.orders import filter_numbered_orders

_CATEGORICAL_COLUMNS = (
    "po_vendor",
    "marketplace_header",
    "incoterms",
    "wh_type",
    "supplier_payment_terms",
    "final_status",
)
_PLANNED_DAYS = "datediff(CAST(planned_prd AS DATE), CAST(snapshot_datetime AS DATE))"

# Use only features known at order placement. A short planned lead time is the strongest predictor after the vendor.
FEATURES = {
    **{name: name for name in _CATEGORICAL_COLUMNS},
    "planned_months": f"least(greatest({_PLANNED_DAYS}, 0), 180) / 30 - 2",
    "planned_fortnights": f"CAST({_PLANNED_DAYS} DIV 14 AS STRING)",
}

# Strength of the zero-mean prior (L2 regularization), measured in training rows. Lines of the same
# order have correlated outcomes, so the effective sample size is smaller than the row count.
PRIOR_WEIGHT = 8.0


def placed_lines(snapshots: DataFrame, stage_dates: DataFrame) -> DataFrame:
    """Return the first snapshot of each planned order line, with its ``due_date`` and ``is_late`` flag."""
    first_snapshots = first_per_key(
        filter_numbered_orders(snapshots), LINE_KEY, "snapshot_datetime", "row_id"
    )
    return add_on_time_flag(
        first_snapshots.where("planned_prd IS NOT NULL"), stage_dates
    ).select(
        *LINE_KEY,
        *_CATEGORICAL_COLUMNS,
        "planned_prd",
        "snapshot_datetime",
        "due_date",
        (~F.col("is_on_time")).alias("is_late"),
    )


def score_late_risk(
    lines: DataFrame, train_before: date, run_date: date, model_dir: str
) -> DataFrame:
    """Train on the ``placed_lines`` rows due before ``train_before`` and score the rest.

    ``was_late`` is populated where the outcome is already known, so the scores can be evaluated.
    """
    lines = materialize(lines, "placed-lines")
    is_training_row = F.col("due_date") < F.lit(train_before)
    # Add one featureless pseudo-observation per class so the odds stay defined with little training data.
    prior_df = lines.sparkSession.sql("SELECT explode(array(true, false)) AS is_late")
    train_df = lines.where(is_training_row).unionByName(
        prior_df, allowMissingColumns=True
    )
    train_df = train_df.withColumn("label", F.col("is_late").cast("double"))

    estimator = LogisticRegression(
        regParam=PRIOR_WEIGHT / train_df.count(),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = fit_and_reload(train_df, FEATURES, estimator, model_dir)
    return model.transform(lines.where(~is_training_row)).select(
        *LINE_KEY,
        "due_date",
        F.when(F.col("due_date") < F.lit(run_date), F.col("is_late")).alias("was_late"),
        vector_to_array("probability")[1].alias("late_probability"),
    )
