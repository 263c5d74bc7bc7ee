"""Client segmentation by activity, spending level, online usage and chip usage."""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.money import log_purchase
from cardledger.functions.text import is_online
from cardledger.session import checkpoint_df, run_concurrently, new_scratch_path
from cardledger.sources.datasets import load_history
from cardledger.sources.folder import Folder

FEATURE_COLUMNS = ("log_count", "log_amount", "online_share", "chip_share")
NUM_RESTARTS = 6
# A standard deviation this small is rounding noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12

_MODEL_FILE = "segments.json"


def build_client_features(txns: DataFrame) -> DataFrame:
    """Aggregate each client's purchases into the four ``FEATURE_COLUMNS``."""
    purchases = txns.filter((F.col("amount") > 0) & F.isnotnull("client_id"))
    return purchases.groupBy("client_id").agg(
        F.log(F.count("*")).alias("log_count"),
        F.avg(log_purchase(F.col("amount"))).alias("log_amount"),
        (F.count_if(is_online(F.col("merchant_city"))) / F.count("*")).alias(
            "online_share"
        ),
        (F.count_if("use_chip") / F.count("*")).alias("chip_share"),
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and each segment's centroid in the scaled feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, segments: int) -> "Segmentation":
        """Run k-means concurrently with several seeds and keep the lowest-cost model."""
        client_count, means, stddevs = features.agg(
            F.count("*"),
            F.array(*map(F.avg, FEATURE_COLUMNS)),
            F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
        ).first()
        if not client_count or max(stddevs) <= MIN_STDDEV:
            zeros = [0.0] * len(FEATURE_COLUMNS)
            return cls(zeros, zeros, [zeros])
        scaled = F.array(*cls(means, stddevs, [])._scaled())
        training_df = features.select(array_to_vector(scaled).alias("features"))
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=50, tol=0.01)
            for seed in range(NUM_RESTARTS)
        )
        models = run_concurrently(
            features.sparkSession,
            *(partial(kmeans.fit, training_df) for kmeans in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a saved model from the directory ``path``."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(asdict(self)))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        scaled = self._scaled()
        distances = F.array(
            *(
                sum(
                    F.pow(feature - coord, 2)
                    for feature, coord in zip(scaled, centre, strict=True)
                )
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return features.withColumn("segment", nearest_index.cast("int"))

    def _scaled(self) -> list[Column]:
        return [
            (F.col(name) - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
            for name, mean, stddev in zip(
                FEATURE_COLUMNS, self.means, self.deviations, strict=True
            )
        ]


def client_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, model_path: str | None = None
) -> DataFrame:
    """Cluster clients by their stored transactions and save the centroids and scaling."""
    features = checkpoint_df(build_client_features(load_history(spark, data_dir)))
    segmentation = Segmentation.fit(features, segments)
    segmentation.save(spark, model_path or new_scratch_path(spark, "segments"))
    return segmentation.assign(features)
