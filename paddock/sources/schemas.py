"""Declared schemas of the raw timing feeds, one row per landed JSON line."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampType)

_TS = "timestamp"
_TYPES = {"bigint": LongType(), "smallint": ShortType(), "int": IntegerType(), "double": DoubleType(),
          "string": StringType(), "boolean": BooleanType(), "timestamp": TimestampType(),
          "array<smallint>": ArrayType(ShortType())}


def _schema(columns: str) -> StructType:
    """A schema from "name type, name type, ..." with the column types the feeds use."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


MEETINGS = _schema(
    "meeting_key bigint, year smallint, meeting_name string, meeting_official_name string, "
    "circuit_key bigint, circuit_short_name string, location string, country_name string, "
    "country_code string, circuit_type string, date_start string, gmt_offset string, "
    "src_file string, line_no bigint"
)
SESSIONS = _schema(
    "session_key bigint, meeting_key bigint, session_name string, session_type string, "
    "date_start string, date_end string, year smallint, is_cancelled boolean, "
    "circuit_short_name string, circuit_key bigint, src_file string, line_no bigint"
)
ROSTERS = _schema(
    "session_key bigint, meeting_key bigint, driver_number smallint, full_name string, "
    "first_name string, last_name string, name_acronym string, team_name string, "
    "team_colour string, headshot_url string, src_file string, line_no bigint"
)
SESSION_RESULTS = _schema(
    "session_key bigint, driver_number smallint, position smallint, points double, "
    "number_of_laps smallint, dnf boolean, dns boolean, dsq boolean, duration string, "
    "gap_to_leader string, src_file string, line_no bigint"
)
LAPS = _schema(
    f"session_key bigint, driver_number smallint, lap_number smallint, date_start {_TS}, "
    "lap_duration double, duration_sector_1 double, duration_sector_2 double, "
    "duration_sector_3 double, i1_speed smallint, i2_speed smallint, st_speed smallint, "
    "is_pit_out_lap boolean, segments_sector_1 array<smallint>, "
    "segments_sector_2 array<smallint>, segments_sector_3 array<smallint>, "
    "src_file string, line_no bigint"
)
STINTS = _schema(
    "session_key bigint, driver_number smallint, stint_number smallint, lap_start smallint, "
    "lap_end smallint, compound string, tyre_age_at_start smallint"
)
PIT_STOPS = _schema(
    f"session_key bigint, driver_number smallint, lap_number smallint, date {_TS}, "
    "pit_duration double, lane_duration double, stop_duration double"
)
RACE_CONTROL = _schema(
    f"session_key bigint, date {_TS}, category string, flag string, scope string, "
    "sector smallint, lap_number smallint, driver_number smallint, message string"
)
WEATHER_SAMPLES = _schema(
    f"session_key bigint, date {_TS}, air_temperature double, track_temperature double, "
    "humidity double, pressure double, rainfall smallint, wind_speed double, "
    "wind_direction smallint"
)
OVERTAKES = _schema(
    f"session_key bigint, date {_TS}, overtaking_driver_number smallint, "
    "overtaken_driver_number smallint, position smallint"
)
CAR_SAMPLES = _schema(
    f"session_key bigint, driver_number smallint, date {_TS}, speed smallint, rpm int, "
    "n_gear smallint, throttle smallint, brake smallint, drs smallint, src_file string"
)
LOCATION_SAMPLES = _schema(
    f"session_key bigint, driver_number smallint, date {_TS}, x int, y int, z int, src_file string"
)

SCHEMAS = {
    "meetings": MEETINGS,
    "sessions": SESSIONS,
    "rosters": ROSTERS,
    "session_results": SESSION_RESULTS,
    "laps": LAPS,
    "stints": STINTS,
    "pit_stops": PIT_STOPS,
    "race_control": RACE_CONTROL,
    "weather_samples": WEATHER_SAMPLES,
    "overtakes": OVERTAKES,
    "car_samples": CAR_SAMPLES,
    "location_samples": LOCATION_SAMPLES,
}
