"""Column names, schemas and defaults shared across jobs."""

# The year that jobs filter to by default.
DEFAULT_YEAR = 2024

# Every year that the raw export covers.
HISTORY_YEARS = (2020, 2021, 2022, 2023, 2024)

# The fields of a raw export line, in file order.
RAW_FIELDS = (
    "transit_timestamp",
    "transit_mode",
    "station_complex_id",
    "station_complex",
    "borough",
    "payment_method",
    "fare_class_category",
    "ridership",
    "transfers",
    "latitude",
    "longitude",
    "georeference",
)

STATION = "station_complex_id"

# The string columns of a record.
LABEL_COLUMNS = (STATION, "payment_method", "fare_class_category")

# Records are deduplicated on these five columns.
RECORD_COLUMNS = ("hour_start", *LABEL_COLUMNS, "ridership")

# The grain of the hourly totals.
HOURLY_KEY = ("hour_start", STATION, "payment_method")

HOURLY_KEY_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, station_complex_id STRING, payment_method STRING"
)
HOURLY_SCHEMA = f"{HOURLY_KEY_SCHEMA}, total_ridership BIGINT"
RECORD_SCHEMA = f"{HOURLY_KEY_SCHEMA}, fare_class_category STRING, ridership INT"

TABLE_SCHEMAS = {
    "ridership_lines": "line_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, line STRING",
    "cleaned_lines": "line_id BIGINT, file_name STRING, line STRING",
    "fare_counts": (
        "transit_timestamp TIMESTAMP_NTZ, transit_mode STRING, station_complex_id STRING, "
        "station_complex STRING, borough STRING, payment_method STRING, "
        "fare_class_category STRING, ridership INT, transfers INT, latitude DOUBLE, "
        "longitude DOUBLE, georeference STRING, received_at TIMESTAMP_NTZ"
    ),
    "station_complexes": (
        "station_complex_id STRING, station_complex STRING, borough STRING, latitude DOUBLE, "
        "longitude DOUBLE, routes ARRAY<STRING>"
    ),
    "weather_observations": (
        "borough STRING, observed_at TIMESTAMP_NTZ, temperature_c DOUBLE, "
        "precipitation_mm DOUBLE, wind_kmh DOUBLE"
    ),
    "crime_reports": (
        "report_id BIGINT, occurred_at TIMESTAMP_NTZ, reported_at TIMESTAMP_NTZ, offense STRING, "
        "severity STRING, borough STRING, latitude DOUBLE, longitude DOUBLE, remarks STRING"
    ),
}
