"""Jobs that align forecasts with observations and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import align as A, comparison, nearest, quality as Q, rain, verification as V
from forecheck.operators.zones import ZoneIndex, observations_in_zones
from forecheck.session import run_folder, use_utc
from forecheck.tables import read_table

# Pairs with a target before this instant train the bias correction; later ones test it.
TRAIN_UNTIL = "2026-01-07 00:00:00"


class Inputs:
    """The tables a verification job reads, with the zone index built once."""

    def __init__(self, spark: SparkSession, folder: str, forecasts: str = "point_forecasts",
                 observations: str = "station_obs"):
        use_utc(spark)
        self.spark = spark
        self.fc = read_table(spark, folder, forecasts)
        self.obs = read_table(spark, folder, observations)
        self.zones = read_table(spark, folder, "forecast_zones")
        self.services = read_table(spark, folder, "weather_services")
        self.owm = read_table(spark, folder, "owm_onecall")
        self.index = ZoneIndex(self.zones)

    def means(self) -> DataFrame:
        return A.zone_observation_means(self.obs, self.index)

    def pairs(self) -> DataFrame:
        return A.pair_forecasts(A.hourly_forecasts_in_zones(self.fc, self.index), self.means())


def zone_observation_means(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).means()


def complete_observation_means(spark: SparkSession, folder: str) -> DataFrame:
    """An observed mean for every zone and hour with forecasts, estimated from near stations where it has none.

    The nested forecast-versus-observation table is written from them, estimates marked as such.
    """
    i = Inputs(spark, folder)
    out = run_folder(spark, "complete_observation_means")
    forecasts = A.hourly_forecasts_in_zones(i.fc, i.index)
    nearest.complete_means(forecasts, i.obs, i.zones, i.index).write.parquet(f"{out}/means")
    means = spark.read.parquet(f"{out}/means")
    observed = means.withColumnRenamed("target_start", "window_start")
    nested = A.forecast_v_obs(A.pair_forecasts(forecasts, observed), observed, i.zones,
                              F.to_json(F.struct("estimated", "n_stations")))
    A.check_forecast_v_obs(nested).write.parquet(f"{out}/forecast_v_obs")
    return means


def observation_window_match(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    rows = observations_in_zones(i.obs, i.index).select("zone_id", "station_id", "observed_at", "temp_c")
    return A.match_windows(rows, A.forecast_windows(i.fc, i.index)).select(
        "zone_id", "target_start", "target_finish", "station_id", "observed_at", "temp_c")


def forecast_observation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).pairs()


def forecast_v_obs_build(spark: SparkSession, folder: str) -> DataFrame:
    """The nested forecast-versus-observation table, written, checked and returned flattened."""
    i = Inputs(spark, folder)
    means = i.means()
    pairs = A.pair_forecasts(A.hourly_forecasts_in_zones(i.fc, i.index), means)
    path = run_folder(spark, "forecast_v_obs") + "/table"
    A.check_forecast_v_obs(A.forecast_v_obs(pairs, means, i.zones)).write.parquet(path)
    return A.flatten_forecast_v_obs(spark.read.parquet(path))


def service_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Q.service_scores(Inputs(spark, folder).pairs())


def _materialize(spark: SparkSession, name: str, build) -> DataFrame:
    """Write the flat scores once, build the nested table from what was written, return the flat rows.

    ``build(flat) -> (flat, nested)``; the pairs behind the scores are computed
    a single time.
    """
    out = run_folder(spark, name)
    first_flat, _ = build(None)
    first_flat.write.parquet(f"{out}/flat")
    flat = spark.read.parquet(f"{out}/flat")
    _, nested = build(flat)
    nested.write.parquet(f"{out}/table")
    return flat


def quality_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per UTC day and service; the nested table is written beside the flat rows."""
    i = Inputs(spark, folder)
    return _materialize(spark, "quality_by_period",
                        lambda flat: Q.quality_by_period(i.pairs(), i.services, flat=flat))


def quality_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per UTC day, lead hour and service; the nested table is written beside the flat rows."""
    i = Inputs(spark, folder)
    return _materialize(spark, "quality_by_lead", lambda flat: Q.quality_by_lead(i.pairs(), i.services, flat=flat))


def quality_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per UTC day, city list and service; the nested table is written beside the flat rows."""
    i = Inputs(spark, folder)
    return _materialize(spark, "quality_by_region",
                        lambda flat: Q.quality_by_region(i.pairs(), i.zones, i.services, flat=flat))


def rain_contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    return V.rain_contingency(Inputs(spark, folder).pairs())


def pop_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return V.pop_reliability(Inputs(spark, folder).pairs())


def persistence_skill(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    means = i.means()
    pairs = A.pair_forecasts(A.hourly_forecasts_in_zones(i.fc, i.index), means)
    return V.persistence_skill(pairs, means)


def service_rank_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return V.service_rank(Inputs(spark, folder).pairs())


def lead_error_growth(spark: SparkSession, folder: str) -> DataFrame:
    return V.lead_error_growth(Inputs(spark, folder).pairs())


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return V.error_quantiles(Inputs(spark, folder).pairs())


def temperature_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    return V.bias_correction(Inputs(spark, folder).pairs(), TRAIN_UNTIL)


def daily_extremes_verification(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return V.daily_extremes(i.owm, i.obs, i.index)


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return V.forecast_coverage(Inputs(spark, folder).fc)


def owm_alerts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return V.alerts_by_hour(Inputs(spark, folder).owm)


def zone_station_activity(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return V.zone_station_activity(i.obs, i.index)


def station_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return V.station_outliers(i.obs, i.index)


def station_error_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations clustered by their hour-of-day deviation from zone hourly means."""
    from forecheck.operators.learning import station_clusters
    i = Inputs(spark, folder)
    return station_clusters(i.obs, i.index)


def rain_occurrence_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-service logistic model of observed rain, trained on early days and scored on later ones."""
    from forecheck.operators.learning import rain_occurrence
    return rain_occurrence(Inputs(spark, folder).pairs(), TRAIN_UNTIL)


def service_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Every two services' temperature errors where both forecast the same zone, hour and lead."""
    return comparison.head_to_head(Inputs(spark, folder, "city_forecasts", "city_obs").pairs())


def service_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights that blend the services' temperature forecasts in towns that several of them cover."""
    return comparison.blend_weights(Inputs(spark, folder, "city_forecasts", "city_obs").pairs())


def service_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """How each service is doing: its latest issue, and its temperature error this week and the week before."""
    i = Inputs(spark, folder, "city_forecasts", "city_obs")
    return comparison.status_board(i.pairs(), i.fc, i.services)


def accuracy_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """For every two services, the difference in temperature error with its 95% interval."""
    return comparison.difference_intervals(Inputs(spark, folder, "city_forecasts", "city_obs").pairs())


def best_service_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of the lately most accurate service, for every zone, hour and lead."""
    i = Inputs(spark, folder, "city_forecasts", "city_obs")
    return comparison.best_recent(i.pairs(), A.hourly_forecasts_in_zones(i.fc, i.index))


def temperature_error_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature error per service and day, week and month, from daily summaries that are written first."""
    path = run_folder(spark, "temperature_error_calendar") + "/daily"
    Q.daily_error_summaries(Inputs(spark, folder, "city_forecasts", "city_obs").pairs()).write.parquet(path)
    return Q.error_calendar(spark.read.parquet(path))


def rain_probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Rain probabilities corrected by what early days teach, scored on later ones; the curves are written."""
    path = run_folder(spark, "rain_probability_calibration") + "/curves"
    rain.calibration_curves(Inputs(spark, folder, "city_forecasts", "city_obs").pairs(), TRAIN_UNTIL).write.parquet(path)
    return rain.calibration_scores(spark.read.parquet(path))


def rain_event_timing(spark: SparkSession, folder: str) -> DataFrame:
    """How early or late, and how long, forecast rain is against observed rain, per service and lead."""
    i = Inputs(spark, folder, "city_forecasts", "city_obs")
    return rain.event_timing(i.fc, i.obs, i.index)
