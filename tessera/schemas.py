"""Declared schemas of the raw inputs and of the modelled tables.

Reading with a declared schema avoids an inference pass over the data and fixes
column types regardless of which files happen to be present.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "boolean": T.BooleanType(), "timestamp": T.TimestampType()}


def _struct(spec: str) -> T.StructType:
    """``"name type, name type"`` to a StructType (usable before any session exists)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Music service -------------------------------------------------------------------------

PLAY_LOG = _struct(
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId bigint, song string, status bigint, ts bigint, "
    "userAgent string, userId string, file_path string"
)

SONG_CATALOG = _struct(
    "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, "
    "year bigint, file_path string"
)

SESSION_EVENTS = _struct(
    "line_no bigint, artist string, firstName string, gender string, itemInSession string, "
    "lastName string, length string, level string, location string, sessionId string, "
    "song string, userId string"
)

# Flights ------------------------------------------------------------------------------

FLIGHT_COLUMNS = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
    "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF", "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME",
    "DISTANCE", "WHEELS_ON", "TAXI_IN", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "ARRIVAL_DELAY",
    "DIVERTED", "CANCELLED", "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]
FLIGHT_RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS])

AIRCRAFT_REGISTRY = _struct(
    "n_number string, serial_number string, mfr_model_code string, eng_mfr_code string, "
    "year_mfr string, type_aircraft string, type_engine string"
)

AIRPORTS = _struct(
    "iata string, icao string, name string, city string, country string, latitude string, "
    "longitude string, altitude string, timezone string, dst string, tz string"
)

AIRLINES = _struct("iata_code string, airline string")

# Posts --------------------------------------------------------------------------------

POST_ARCHIVE = _struct(
    "tweet_id bigint, in_reply_to_status_id bigint, in_reply_to_user_id bigint, timestamp string, "
    "source string, text string, retweeted_status_id bigint, retweeted_status_user_id bigint, "
    "retweeted_status_timestamp string, expanded_urls string, rating_numerator bigint, "
    "rating_denominator bigint, name string, doggo string, floofer string, pupper string, puppo string"
)

IMAGE_PREDICTIONS = _struct(
    "tweet_id bigint, jpg_url string, img_num bigint, p1 string, p1_conf double, p1_dog boolean, "
    "p2 string, p2_conf double, p2_dog boolean, p3 string, p3_conf double, p3_dog boolean"
)

POST_ENGAGEMENT = _struct(
    "id bigint, created_at string, retweet_count bigint, favorite_count bigint, lang string"
)

# Shop pages ---------------------------------------------------------------------------

PRODUCT_PAGES = _struct("url string, html string, fetched_at timestamp")

INPUTS = {
    "play_log": PLAY_LOG,
    "song_catalog": SONG_CATALOG,
    "session_events": SESSION_EVENTS,
    "flight_records": FLIGHT_RECORDS,
    "aircraft_registry": AIRCRAFT_REGISTRY,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "post_archive": POST_ARCHIVE,
    "image_predictions": IMAGE_PREDICTIONS,
    "post_engagement": POST_ENGAGEMENT,
    "product_pages": PRODUCT_PAGES,
}
