"""Predict fraud probability from a payment's own fields. The fixed risk score is unsuitable because it leaks the label.

The fields are bucketed into a few low-cardinality features, so any number of payments aggregates to at most 22,000
feature combinations and their counts. Training takes one aggregation over the payments; the logistic regression then
iterates over that small weighted table and reaches the same optimum as it would on the individual rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.risk import is_fraud, is_labelled
from paystrata.sources.scratch import materialize, new_folder

# Defined in SQL so the saved model includes its preprocessing. Every feature is non-null and low-cardinality.
_BASE_FEATURES = {
    "kind": "CASE WHEN transaction_type IN ('TRANSFER', 'CASH_OUT', 'PAYMENT') THEN transaction_type ELSE 'OTHER' END",
    "magnitude": "rint(2 * log10(least(greatest(nanvl(amount, NULL), 1), 1e9))) / 2 - 4",
    "balance_share": "floor(8 * least(greatest(try_divide(amount, oldbalanceorg), 0), 1)) / 8",
    "empties_account": "int(newbalanceorig <=> 0)",
    "at_night": "IF(pmod(bigint(step), 24) <= 6, 1, 0)",
    "just_under_limit": "IF(amount BETWEEN 180000 AND 200000, 1, 0)",
    "receiver_was_empty": "int(oldbalancedest <=> 0)",
}
_TERMS = [
    "1",
    "magnitude * magnitude",
    "balance_share * balance_share",
    *(name for name in _BASE_FEATURES if name != "kind"),
]
_TYPE_CATEGORIES = ("TRANSFER", "CASH_OUT", "PAYMENT", "OTHER")
# Fraud patterns differ by payment type, so each type gets its own coefficient for every term.
_FEATURES = [
    f"IF(kind = '{category}', {term}, 0)"
    for category in _TYPE_CATEGORIES
    for term in _TERMS
]


def train_fraud_model(
    payments: DataFrame, regularization: float = 1e-3
) -> PipelineModel:
    """Fit the model on all payments labelled 0 or 1. The payment system's flag and the risk score are not features."""
    preprocessor = _make_column_transformer(_BASE_FEATURES)
    features = {f"feature_{i}": expression for i, expression in enumerate(_FEATURES)}
    encoders = [
        _make_column_transformer(features),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ]

    counts_df = (
        preprocessor.transform(payments.where(is_labelled()))
        .groupBy(*_BASE_FEATURES, "isfraud")
        .count()
    )
    # A featureless pseudo-count of 0.5 per label keeps the fit defined when a label is missing or the input is empty.
    prior_df = payments.sparkSession.range(2).select(
        F.col("id").cast("int").alias("isfraud"), F.lit(0.5).alias("count")
    )
    # A fixed row order makes the floating-point sums, and so the probabilities, independent of the storage layout.
    weighted_df = (
        counts_df.unionByName(prior_df, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions(*_BASE_FEATURES, "isfraud")
    )
    # MLlib evaluates its input several times, so materialize the counts to avoid rescanning the payments.
    train_df = PipelineModel(encoders).transform(
        materialize(weighted_df, "trait-counts")
    )
    regression = LogisticRegression(
        labelCol="isfraud", weightCol="count", regParam=regularization, tol=1e-4
    )
    # Save and reload: a freshly fitted model references its session, which is not serializable once it has observed a write.
    model_path = new_folder(payments.sparkSession, "regression")
    regression.fit(train_df).save(model_path)
    return PipelineModel(
        [preprocessor, *encoders, LogisticRegressionModel.load(model_path)]
    )


def with_fraud_probability(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `fraud_probability` to a batch or stream of payments with Silver's column names."""
    scored_df = model.transform(payments)
    return scored_df.select(
        *payments.columns, vector_to_array("probability")[1].alias("fraud_probability")
    )


def compute_auc_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count as half) and precision-recall AUC over the labelled payments.

    The unpartitioned window runs over distinct probabilities, of which there is at most one per feature combination.
    """
    counts_df = (
        scored_df.where(is_labelled())
        .groupBy("fraud_probability")
        .agg(
            F.count_if(is_fraud()).alias("frauds"),
            F.count_if(~is_fraud()).alias("others"),
        )
    )
    positives = F.col("frauds")
    negatives = F.col("others")
    window = Window.orderBy(F.desc("fraud_probability"))
    curve_df = counts_df.withColumns(
        {
            "caught": F.sum(positives).over(window),
            "alerts": F.sum(positives + negatives).over(window),
        }
    )
    positives_ranked_higher = F.col("caught") - positives / 2
    precision = F.col("caught") / F.col("alerts")
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return curve_df.agg(
        F.zeroifnull(F.sum(positives + negatives)).alias("labelled_rows"),
        F.zeroifnull(F.sum(positives)).alias("fraud_rows"),
        F.try_divide(F.sum(negatives * positives_ranked_higher), num_pairs).alias(
            "roc_area"
        ),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "precision_recall_area"
        ),
    )


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
