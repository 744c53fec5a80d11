"""Models learned from the aligned data with Spark ML (distributed fits, no driver-side data)."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.functions.time import hour_start
from forecheck.operators.align import zone_observation_means
from forecheck.operators.zones import ZoneIndex, observations_in_zones
from forecheck.session import checkpoint_root

HOURS = list(range(24))
WET_MM = 0.1
RAIN_FEATURES = ["f_precipitation_mm", "f_precipitation_prob", "f_temp_c", "f_wind_speed_ms", "f_uv_index"]


def station_profiles(obs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per station: mean deviation of its temperature from its zone's hourly mean, by UTC hour of day."""
    rows = observations_in_zones(obs, index).where(F.col("temp_c").isNotNull())
    means = zone_observation_means(obs, index).select("zone_id", "window_start", F.col("temp_c").alias("zone_temp"))
    dev = (rows.withColumn("window_start", hour_start("observed_at"))
           .join(means, ["zone_id", "window_start"])
           .select("station_id", "zone_id", F.hour("window_start").alias("hod"),
                   (F.col("temp_c") - F.col("zone_temp")).alias("dev")))
    prof = dev.groupBy("station_id", "zone_id").pivot("hod", HOURS).agg(F.avg("dev"))
    counts = dev.groupBy("station_id", "zone_id").agg(F.count(F.lit(1)).alias("n_obs"),
                                                      F.avg("dev").alias("mean_deviation"))
    prof = prof.na.fill(0.0, [str(h) for h in HOURS])
    return prof.join(counts, ["station_id", "zone_id"])


def station_clusters(obs: DataFrame, index: ZoneIndex, k: int = 3, seed: int = 7) -> DataFrame:
    """Stations grouped by KMeans on their 24-hour deviation profiles."""
    prof = station_profiles(obs, index)
    vec = VectorAssembler(inputCols=[str(h) for h in HOURS], outputCol="features").transform(prof)
    # The fit passes over the profiles repeatedly: cut the lineage in the shared checkpoint folder.
    checkpoint_root(obs.sparkSession)
    vec = vec.checkpoint()
    n = vec.count()
    if n == 0:
        return vec.select("station_id", "zone_id", F.lit(None).cast("int").alias("cluster"), "n_obs",
                          "mean_deviation", F.array().cast("array<double>").alias("profile"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select("station_id", "zone_id", F.col("cluster").cast("int"), "n_obs", "mean_deviation",
                      vector_to_array("features").alias("profile"))


def _features(pairs: DataFrame) -> DataFrame:
    cols = []
    for c in RAIN_FEATURES:
        cols += [F.coalesce(F.col(c), F.lit(0.0)).alias(c), F.col(c).isNull().cast("double").alias(f"{c}_missing")]
    lead = F.col("forecast_before_hr").cast("double").alias("lead")
    return pairs.where(F.col("o_precipitation_mm").isNotNull()).select(
        "service", "target_start", *cols, lead,
        (F.col("o_precipitation_mm") >= WET_MM).cast("double").alias("label"))


def rain_occurrence(pairs: DataFrame, split, max_iter: int = 50) -> DataFrame:
    """Per service, a logistic model of observed rain from the forecast fields.

    Trained on pairs with a target before ``split`` and scored on the rest
    against climatology (the training rain rate): Brier scores, log loss and AUC.
    """
    data = _features(pairs)
    inputs = [c for c in data.columns if c not in ("service", "target_start", "label")]
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(data)
    # Each fit and score passes over the pairs several times: cut the lineage once.
    checkpoint_root(pairs.sparkSession)
    data = data.checkpoint()
    is_train = F.col("target_start") < F.lit(split).cast("timestamp")
    services = [r.service for r in data.select("service").distinct().collect()]
    spark = pairs.sparkSession
    rows = []
    for s in sorted(services):
        d = data.where(F.col("service") == s)
        train, test = d.where(is_train), d.where(~is_train)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).collect()[0]
        n_test = test.count()
        row = {"service": s, "n_train": stats.n, "n_test": n_test, "train_rain_rate": stats.rate,
               "brier_model": None, "brier_climatology": None, "log_loss": None, "auc": None, "coefficients": None}
        if stats.n and n_test and stats.rate not in (0.0, 1.0):
            model = LogisticRegression(maxIter=max_iter, regParam=0.01, featuresCol="features",
                                       labelCol="label").fit(train)
            scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
            eps = 1e-12
            m = scored.agg(
                F.avg(F.pow(F.col("p") - F.col("label"), 2)).alias("brier"),
                F.avg(F.pow(F.lit(stats.rate) - F.col("label"), 2)).alias("clim"),
                F.avg(-(F.col("label") * F.log(F.greatest(F.col("p"), F.lit(eps)))
                        + (1 - F.col("label")) * F.log(F.greatest(1 - F.col("p"), F.lit(eps))))).alias("ll"),
                F.countDistinct("label").alias("classes")).collect()[0]
            auc = None
            if m.classes == 2:
                auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
            row.update(brier_model=m.brier, brier_climatology=m.clim, log_loss=m.ll, auc=auc,
                       coefficients=json.dumps(dict(zip(inputs + ["intercept"],
                                                        [*map(float, model.coefficients), float(model.intercept)]))))
        rows.append(row)
    schema = ("service string, n_train bigint, n_test bigint, train_rain_rate double, brier_model double, "
              "brier_climatology double, log_loss double, auc double, coefficients string")
    return spark.createDataFrame(rows, schema) if rows else spark.createDataFrame([], schema)
