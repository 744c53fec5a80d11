"""Fixed table schemas (Spark DDL). Field order follows the declared tables."""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string


def ddl(text: str) -> StructType:
    return _parse_datatype_string(text)


LANDED = "path string, body string, modified_at timestamp"
QUARANTINE = "path string, feed string, reason string, body string, recorded_at timestamp"
LEDGER = "path string, outcome string, recorded_at timestamp"
# What the loads record of their own: also the load, the feed and how many raw rows a file gave.
LOAD_LEDGER = LEDGER + ", load_id string, feed string, n_rows bigint"
MET_STEPS = ("lat double, lon double, issued_at timestamp, target_start timestamp, temp_c double, wind_speed_ms double, "
             "wind_dir_deg double, precipitation_mm double, symbol_code string")

KMA_LONG = ("category string, fcstValue string, nx bigint, ny bigint, "
            "baseTimestamp timestamp, fcstTimestamp timestamp")
KMA_OBS_LONG = "category string, obsrValue string, nx bigint, ny bigint, observed_at timestamp"
KMA_WIDE = ("baseTimestamp timestamp, fcstTimestamp timestamp, nx bigint, ny bigint, "
            "temp_c bigint, precipitation_mm string, sky_code bigint, ew_wind_ms double, "
            "ns_wind_ms double, humidity_pct bigint, precipitation_code bigint, "
            "lightning_code bigint, wind_dir_deg bigint, wind_speed_ms bigint")

NWS_PERIOD = ("struct<detailedForecast:string,shortForecast:string,windDirection:string,"
              "temperatureUnit:string,icon:string,temperatureTrend:string,endTime:timestamp,"
              "temperature:bigint,isDaytime:boolean,startTime:timestamp,name:string,"
              "windSpeed:string,number:bigint>")
NWS_PROPERTIES = (f"periods array<{NWS_PERIOD}>, updateTime timestamp, validTimes string, "
                  "forecastGenerator string, updated timestamp, generatedAt timestamp, "
                  "units string, elevation struct<unitCode:string,value:double>")
NWS_RAW = NWS_PROPERTIES + ", geometry string"

OWM_WEATHER = "array<struct<description:string,icon:string,main:string,id:bigint>>"
OWM_PRECIP = "struct<last_hr:double>"
OWM_HOURLY = (f"struct<rain:{OWM_PRECIP},weather:{OWM_WEATHER},snow:{OWM_PRECIP},wind_deg:double,"
              "clouds:double,humidity:double,uvi:double,dew_point:double,visibility:double,"
              "pressure:double,wind_speed:double,pop:double,feels_like:double,wind_gust:double,"
              "temp:double,dt:bigint>")
OWM_DAILY = (f"struct<rain:double,snow:double,clouds:double,weather:{OWM_WEATHER},wind_deg:double,"
             "uvi:double,moonrise:bigint,humidity:double,pressure:double,pop:double,"
             "feels_like:struct<morn:double,night:double,eve:double,day:double>,wind_gust:double,"
             "dt:bigint,temp:struct<morn:double,night:double,max:double,day:double,min:double,"
             "eve:double>,moon_phase:double,dew_point:double,moonset:bigint,sunrise:bigint,"
             "wind_speed:double,sunset:bigint>")
OWM_ALERT = ("struct<sender_name:string,event:string,start:bigint,end:bigint,description:string,"
             "tags:array<string>>")
# Raw OpenWeather table: current hoisted to current_*, in declared order.
OWM_RAW_COLUMNS = [
    ("current_rain", OWM_PRECIP), ("current_wind_speed", "double"),
    ("current_weather", OWM_WEATHER), ("current_visibility", "double"),
    ("current_clouds", "double"), ("current_dew_point", "double"),
    ("current_snow", OWM_PRECIP), ("current_wind_gust", "double"), ("current_uvi", "double"),
    ("current_feels_like", "double"), ("current_humidity", "double"),
    ("current_sunrise", "bigint"), ("timezone_offset", "bigint"), ("current_sunset", "bigint"),
    ("current_dt", "bigint"), ("current_temp", "double"), ("lat", "double"),
    ("timezone", "string"), ("current_pressure", "double"), ("daily", f"array<{OWM_DAILY}>"),
    ("current_wind_deg", "double"), ("lon", "double"), ("hourly", f"array<{OWM_HOURLY}>"),
    ("alerts", f"array<{OWM_ALERT}>"),
]
OWM_RAW = ", ".join(f"{n} {t}" for n, t in OWM_RAW_COLUMNS)

SERVICE = ("struct<service_id:bigint,name:string,website:string,is_closed:boolean,"
           "not_changed_since:timestamp_ntz>")
WEATHER_SERVICE = ("struct<id:bigint,name:string,website:string,is_closed:boolean,"
                   "not_changed_since:timestamp_ntz>")

# The nine measures shared by observations, forecasts and scores, in declared order.
MEASURES = ["precipitation_mm", "main_desc", "sub_desc", "temp_c", "wind_speed_ms",
            "wind_dir_deg", "precipitation_prob", "uv_index", "extra_conditions"]
TEXT_MEASURES = {"main_desc", "sub_desc", "extra_conditions"}
MEASURES_DDL = ("precipitation_mm double, main_desc string, sub_desc string, temp_c double, "
                "wind_speed_ms double, wind_dir_deg double, precipitation_prob double, "
                "uv_index double, extra_conditions string")
MEASURES_STRUCT = "struct<" + ",".join(
    f"{m}:{'string' if m in TEXT_MEASURES else 'double'}" for m in MEASURES) + ">"

STD_OBSERVATION = (f"station struct<id:bigint,geography:string>, obs_service {SERVICE}, "
                   f"observed_at timestamp, {MEASURES_DDL}")
STD_FORECAST = ("service string, lat double, lon double, issued_at timestamp, "
                f"target_start timestamp, target_finish timestamp, {MEASURES_DDL}")

CITY = "struct<level1:string,level2:string,level3:string,extra_levels:string>"
FORECAST_ZONE = (f"struct<id:bigint,continent:string,country:string,cities:array<{CITY}>,"
                 "geography_bq:string>")
FORECAST_DATA = ("struct<forecast_before_hr:bigint," + MEASURES_STRUCT[len("struct<"):])
FORECAST_V_OBS = (
    "forecast_target_time_start timestamp, forecast_target_time_finish timestamp, "
    f"forecast_zone {FORECAST_ZONE}, "
    f"forecasts array<struct<forecast_service:string,forecast_data:array<{FORECAST_DATA}>>>, "
    f"observation_mean {MEASURES_STRUCT}")
PERFORMANCE = f"array<struct<weather_service:{WEATHER_SERVICE}," + MEASURES_STRUCT[len("struct<"):] + ">"
QUALITY_BY_PERIOD = f"period_start timestamp, period_end timestamp, performance {PERFORMANCE}"
QUALITY_BY_LEAD = ("period_start timestamp, period_end timestamp, forecast_before_hr bigint, "
                   f"performance {PERFORMANCE}")
QUALITY_BY_REGION = (f"period_start timestamp, period_end timestamp, cities array<{CITY}>, "
                     f"performance {PERFORMANCE}")
