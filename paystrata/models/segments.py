"""Segment senders by payment behaviour using k-means clustering."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paystrata.functions.risk import has_type
from paystrata.schemas import DOUBLE, make_schema
from paystrata.sources.files import escape_glob
from paystrata.sources.records import from_records
from paystrata.sources.scratch import materialize, new_folder

_MODEL_SCHEMA = make_schema(
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)


def aggregate_sender_behaviour(payments: DataFrame) -> DataFrame:
    """Compute each sender's payment count, mean positive amount, and shares of transfers and cash-outs."""
    amount = F.col("amount")
    return payments.groupBy("sender_id").agg(
        F.count("*").alias("txn_count"),
        F.zeroifnull(F.avg(F.when((amount > 0) & (amount < math.inf), amount))).alias(
            "mean_amount"
        ),
        (F.count_if(has_type("TRANSFER")) / F.count("*")).alias("transfer_share"),
        (F.count_if(has_type("CASH_OUT")) / F.count("*")).alias("cash_out_share"),
    )


def _feature_columns() -> list[Column]:
    return [
        F.log1p("txn_count"),
        F.log1p("mean_amount"),
        F.col("transfer_share"),
        F.col("cash_out_share"),
    ]


def _stable_stddev(column: Column) -> Column:
    """Return the population standard deviation, forced to exactly 0 for a constant column to avoid rounding error."""
    return F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)


class Segmentation(NamedTuple):
    """Feature scaling parameters and the segment centroids in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, senders: DataFrame, num_segments: int = 6, seed: int = 1
    ) -> Segmentation:
        """Fit k-means on all `aggregate_sender_behaviour` rows. Too few distinct points yield fewer centroids."""
        means, stddevs = senders.agg(
            F.array(*(F.zeroifnull(F.avg(feature)) for feature in _feature_columns())),
            F.array(*(_stable_stddev(feature) for feature in _feature_columns())),
        ).first()
        single_segment = cls(means, stddevs, [[0.0] * len(means)])
        if not any(stddevs):
            return single_segment
        features_df = senders.select(
            array_to_vector(F.array(*single_segment._point())).alias("features")
        )
        # The default block solver fails if it finds fewer than k centroids.
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row"
        ).fit(features_df)
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Segmentation:
        """Load a segmentation written by `save`."""
        return cls(
            *spark.read.schema(_MODEL_SCHEMA).parquet(escape_glob(folder)).first()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write scaling parameters and centroids to a new folder, so new senders can be assigned to the same segments."""
        from_records(spark, [self._asdict()], _MODEL_SCHEMA).write.parquet(folder)

    def assign(self, senders: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as `segment`."""
        scaled_cols = {f"axis_{i}": feature for i, feature in enumerate(self._point())}
        squared_diffs = [
            [(F.col(name) - value) ** 2 for name, value in zip(scaled_cols, centre)]
            for centre in self.centres
        ]
        distances = F.array(*map(sum, squared_diffs))
        nearest_idx = F.array_position(distances, F.array_min(distances)) - 1
        return (
            senders.withColumns(scaled_cols)
            .withColumn("segment", nearest_idx.cast("int"))
            .drop(*scaled_cols)
        )

    def _point(self) -> list[Column]:
        feature_stats = zip(_feature_columns(), self.means, self.deviations)
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        ]


def segment_senders(payments: DataFrame, folder: str | None = None) -> DataFrame:
    """Return each sender's behaviour features and segment. The fitted model is saved to `folder` or scratch space."""
    spark = payments.sparkSession
    senders = materialize(aggregate_sender_behaviour(payments), "senders")
    segmentation = Segmentation.fit(senders)
    segmentation.save(spark, folder or new_folder(spark, "segmentation"))
    return segmentation.assign(senders)
