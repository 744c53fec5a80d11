"""forecheck: forecast verification on Spark.

Loads archived weather-provider documents (KMA, NWS, OpenWeather, MET Norway),
sets bad documents aside, reshapes every provider into common forecast and
observation tables, aligns forecasts with what was later observed per zone and
hour, and scores each service by period, lead time and region.

Every transform takes and returns DataFrames; reading and writing are kept in
``sources`` so batch jobs and Structured Streaming queries share the same code.
"""

__version__ = "0.1.0"
