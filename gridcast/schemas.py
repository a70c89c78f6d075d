"""Table schemas and the model's fixed settings."""

from __future__ import annotations

from pyspark.sql import types as T

# Forecast horizons in hours, in the order the model emits them.
HORIZONS = [1, 6, 12, 18, 24, 36, 48]
# Input features in model order; t2m and d2m are converted from kelvin to Celsius.
FEATURES = ["t2m", "d2m", "u10", "v10", "sp", "orog"]
CELSIUS_FEATURES = ["t2m", "d2m"]
KELVIN_OFFSET = 273.15
# Default forecast region: latitude 42..45 N, longitude -81..-78 E.
REGION = {"lat_min": 42.0, "lat_max": 45.0, "lon_min": -81.0, "lon_max": -78.0}
# Hours of history the model reads per run.
WINDOW_HOURS = 24
# Standard colour stops used when a run has no values.
FIXED_COLOUR_STOPS = [-30.0, -20.0, -10.0, -5.0, 0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0]

OBSERVATIONS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    *[T.StructField(f, T.DoubleType()) for f in FEATURES],
])

FORECASTS = T.StructType([
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("forecast_time", T.TimestampType()),
    T.StructField("horizon_hours", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("predicted_temp", T.DoubleType()),
])

GROUND_TRUTH = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("actual_temp", T.DoubleType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("records_generated", T.LongType()),
    T.StructField("noaa_data_timestamp", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

EVAL_REPORTS = T.StructType([
    T.StructField("evaluation_date", T.TimestampType()),
    T.StructField("eval_type", T.StringType()),
    T.StructField("metrics", T.StringType()),
])

HORIZON_METRICS = T.StructType([
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("sample_count", T.LongType()),
])

REPORT_JSON = T.StructType([
    T.StructField("overall_rmse", T.DoubleType()),
    T.StructField("overall_mae", T.DoubleType()),
    T.StructField("total_samples", T.LongType()),
    T.StructField("by_horizon", T.MapType(T.StringType(), HORIZON_METRICS)),
])

TABLE_SCHEMAS = {
    "grid_obs": OBSERVATIONS,
    "forecasts": FORECASTS,
    "observed_temps": GROUND_TRUTH,
    "forecast_runs": RUN_LOG,
    "eval_reports": EVAL_REPORTS,
}
