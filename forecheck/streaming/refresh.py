"""Derived tables kept current by recomputing only the partitions a micro-batch touches.

Each micro-batch is staged (idempotently) into an accumulated table partitioned
like the result; the partitions it touches are recomputed from everything
staged so far and overwritten in place. Late rows therefore update their
partition, and a restart repeats nothing. Rewriting a partition costs its
size, so pick the partition grain (day, year) to suit the data volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators.kma import kma_wide
from forecheck.sources.sinks import YEAR_COLUMN, with_year
from forecheck.streaming.runner import BATCH_COLUMN, each_batch, overwrite_partitions, stage_batch, touched


def refresh_partitions(stream: DataFrame, part: str, staging: str, result: str, checkpoint: str,
                       recompute: Callable[[DataFrame], DataFrame],
                       split: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> None:
    """Stage each micro-batch by ``part`` and rebuild the touched ``part`` values of ``result``.

    ``split`` may route a batch to several staging tables (by name); ``recompute``
    receives the staged rows of the touched partitions (a dict when split).
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = touched(batch, part)
        if not keys:
            return
        parts = split(batch) if split else {"": batch}
        for name, df in parts.items():
            stage_batch(df, f"{staging}/{name}" if name else staging, batch_id, [part])
        staged = {name: _read_staged(spark, f"{staging}/{name}" if name else staging, part, keys)
                  for name in parts}
        out = recompute(staged if split else staged[""])
        overwrite_partitions(out, result, [part])

    each_batch(stream, on_batch, checkpoint)


def _read_staged(spark: SparkSession, path: str, part: str, keys: list) -> DataFrame:
    try:
        df = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df.where(F.col(part).isin(keys)).drop(BATCH_COLUMN)


def refresh_kma_wide(long_stream: DataFrame, out: str, strict: bool = True) -> str:
    """Keep the wide KMA table, partitioned by the UTC year of the target, current."""
    def recompute(raw: DataFrame) -> DataFrame:
        return with_year(kma_wide(raw.drop(YEAR_COLUMN), strict))
    refresh_partitions(with_year(long_stream), YEAR_COLUMN, f"{out}/staged", f"{out}/wide",
                       f"{out}/_checkpoints/wide", recompute)
    return f"{out}/wide"


DAY_COLUMN = "day"


def _staged_or_empty(spark: SparkSession, path: str, keys: list, schema: str) -> DataFrame:
    df = _read_staged(spark, path, DAY_COLUMN, keys)
    if df is None:
        from forecheck.schemas import ddl
        return spark.createDataFrame([], ddl(schema))
    return df.drop(DAY_COLUMN)


def refresh_zone_means(obs_stream: DataFrame, zones: DataFrame, out: str) -> str:
    """Zone hourly observed means, partitioned by UTC day, rebuilt for the days each batch touches.

    Recomputing from all staged rows of a day makes identical rows count once
    even when they arrive in different batches.
    """
    from forecheck.operators.align import zone_observation_means
    from forecheck.operators.zones import ZoneIndex
    from forecheck.schemas import STD_OBSERVATION
    index = ZoneIndex(zones)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.withColumn(DAY_COLUMN, F.to_date("observed_at"))
        days = touched(b, DAY_COLUMN)
        if not days:
            return
        stage_batch(b, f"{out}/staged", batch_id, [DAY_COLUMN])
        rows = _staged_or_empty(spark, f"{out}/staged", days, STD_OBSERVATION)
        means = zone_observation_means(rows, index).withColumn(DAY_COLUMN, F.to_date("window_start"))
        overwrite_partitions(means, f"{out}/means", [DAY_COLUMN])

    each_batch(obs_stream, on_batch, f"{out}/_checkpoints/means")
    return f"{out}/means"


def refresh_daily_scores(fc_stream: DataFrame, obs_stream: DataFrame, zones: DataFrame, out: str) -> str:
    """Daily temperature and wind scores per service, rebuilt for the UTC days each batch touches.

    Forecasts and observations arrive in one unioned stream; a day's pairs
    depend only on forecasts targeting that day and observations within it, so
    recomputing touched days gives exactly the batch result, late data included.
    """
    from forecheck.operators.align import forecast_observation_pairs
    from forecheck.operators.zones import ZoneIndex
    from forecheck.schemas import STD_OBSERVATION
    from forecheck.plans.stream_jobs import POINT_FORECAST
    index = ZoneIndex(zones)
    fc_cols, obs_cols = fc_stream.columns, obs_stream.columns
    f = fc_stream.select(F.lit("fc").alias("kind"), F.struct(*fc_cols).alias("fc"),
                         F.to_date("target_start").alias(DAY_COLUMN))
    o = obs_stream.select(F.lit("obs").alias("kind"), F.struct(*obs_cols).alias("obs"),
                          F.to_date("observed_at").alias(DAY_COLUMN))
    both = f.unionByName(o, allowMissingColumns=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = touched(batch, DAY_COLUMN)
        if not days:
            return
        stage_batch(batch.where(F.col("kind") == "fc").select("fc.*", DAY_COLUMN), f"{out}/staged/fc",
                    batch_id, [DAY_COLUMN])
        stage_batch(batch.where(F.col("kind") == "obs").select("obs.*", DAY_COLUMN), f"{out}/staged/obs",
                    batch_id, [DAY_COLUMN])
        fc = _staged_or_empty(spark, f"{out}/staged/fc", days, POINT_FORECAST)
        obs = _staged_or_empty(spark, f"{out}/staged/obs", days, STD_OBSERVATION)
        pairs = forecast_observation_pairs(fc, obs, zones, index)
        scores = daily_scores(pairs).withColumn(DAY_COLUMN, F.to_date("period_start"))
        overwrite_partitions(scores, f"{out}/scores", [DAY_COLUMN])

    each_batch(both, on_batch, f"{out}/_checkpoints/scores")
    return f"{out}/scores"


def daily_scores(pairs: DataFrame) -> DataFrame:
    """Pairs, temperature MAE and wind speed MAE per UTC day of the target and service."""
    from forecheck.functions.metrics import mean_absolute_error
    from forecheck.functions.time import day_start
    return pairs.groupBy(day_start("target_start").alias("period_start"), "service").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        mean_absolute_error(F.col("f_temp_c"), F.col("o_temp_c")).alias("temp_mae"),
        mean_absolute_error(F.col("f_wind_speed_ms"), F.col("o_wind_speed_ms")).alias("wind_speed_mae"))
