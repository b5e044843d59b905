"""Flights warehouse: raw flight records, aircraft registry, airports and airlines to a
six-table star (flights fact; aircraft, airlines, airports, date and time dimensions),
with profiles and quality checks of the raw and modelled tables.

All flight measures stay text, as in the source files.  Cleaning is a single narrow
``select`` per input (no shuffle); the only join is flights to cleaned aircraft.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import (
    date_from_parts, decode_codes, format_clock, format_date, parse_integer, replace_values, slice_text,
    split_clock, strip, weekday_number,
)
from tessera.operators import profile
from tessera.operators.aggregates import duplicate_groups, union_columns
from tessera.operators.keys import row_ids
from tessera.operators.quality import (
    check_not_null, check_row_count, check_unique, combine, duplicate_row_summary, enforce,
    QualityCheckError,
)
from tessera.operators.relational import drop_columns, drop_null_rows, filter_not_in
from tessera.schemas import AIRCRAFT_REGISTRY, AIRLINES, AIRPORTS, FLIGHT_COLUMNS, FLIGHT_RECORDS
from tessera.sources.archives import scan_zip_csv
from tessera.sources.files import stage_csv_positional
from tessera.session import configure, work_dir
from tessera.sources.sinks import write_parquet, write_sorted
from tessera.sources.tables import read_table

# Engine type codes 0-11 and their labels.
ENGINE_TYPES = {
    "0": "None", "1": "Reciprocating", "2": "Turbo-prop", "3": "Turbo-shaft", "4": "Turbo-jet",
    "5": "Turbo-fan", "6": "Ramjet", "7": "2 Cycle", "8": "4 Cycle", "9": "Unknown", "10": "Electric",
    "11": "Rotary",
}
# Aircraft type codes 1-9, H and O and their labels.
AIRCRAFT_TYPES = {
    "1": "Glider", "2": "Balloon", "3": "Blimp/Dirigible", "4": "Fixed wing single engine",
    "5": "Fixed wing multi engine", "6": "Rotorcraft", "7": "Weight-shift-control", "8": "Powered Parachute",
    "9": "Gyroplane", "H": "Hybrid Lift", "O": "Other",
}
# Cancellation reason codes and their labels; other codes pass through unchanged.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "national air system", "D": "security"}
# Manufacture years that are placeholders rather than years.
BAD_YEARS = ["", "0", "195", "196", "197", "199"]

AIRCRAFT_COLUMNS = ["n_number", "serial_number", "mfr_model_code", "eng_mfr_code", "year_mfr",
                    "type_aircraft", "type_engine"]
CLOCKS = {"SCHEDULED_DEPARTURE": "sched_dep", "DEPARTURE_TIME": "dep_time", "WHEELS_OFF": "wheels_off",
          "WHEELS_ON": "wheels_on", "SCHEDULED_ARRIVAL": "sched_arr", "ARRIVAL_TIME": "arr_time"}
CLEAN_FLIGHT_COLUMNS = [
    "date", "airline", "flight_number", "n_number", "origin_airport", "destination_airport", "sched_dep",
    "dep_time", "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time",
    "distance", "wheels_on", "taxi_in", "sched_arr", "arr_time", "arrival_delay", "diverted", "cancelled",
    "cancellation_reason",
]
FACT_COLUMNS = [
    "flight_id", "date", "iata_airline_code", "flight_number", "n_number", "origin_airport",
    "destination_airport", "scheduled_departure", "departure_time", "departure_delay", "taxi_out",
    "wheels_off", "scheduled_time", "elapsed_time", "air_time", "distance", "wheels_on", "taxi_in",
    "scheduled_arrival", "arrival_time", "arrival_delay", "diverted", "cancelled", "cancellation_reason",
    "aircraft_manufacture_year", "aircraft_type", "engine_type",
]
# Sort key of each stored star table.
SORT_KEYS = {"flights": ["flight_id"], "aircraft": ["n_number"], "airlines": ["iata_airline_code"],
             "airports": ["iata_airport_code"], "date": ["date"], "time": ["time"]}


# Raw files -----------------------------------------------------------------------------

def read_flight_archive(spark: SparkSession, path: str, members: str = "flights-*.csv") -> DataFrame:
    """Flight records straight from the zip archive they are published in, one task for each file of the archive."""
    return scan_zip_csv(spark, path, FLIGHT_RECORDS.names, [members])


def read_flight_files(spark: SparkSession, flights: str, aircraft: str, airports: str, airlines: str,
                      airports_encoding: str = "ISO-8859-1") -> dict[str, DataFrame]:
    """The four raw CSV inputs with headers, every field as text bound by position to the
    declared columns; the airport list is read in its Latin-1 encoding."""
    return {
        "flight_records": stage_csv_positional(spark, flights, FLIGHT_RECORDS),
        "aircraft_registry": stage_csv_positional(spark, aircraft, AIRCRAFT_REGISTRY),
        "airports": stage_csv_positional(spark, airports, AIRPORTS, encoding=airports_encoding),
        "airlines": stage_csv_positional(spark, airlines, AIRLINES),
    }


# Cleaning ------------------------------------------------------------------------------

def clean_aircraft(raw: DataFrame) -> DataFrame:
    """Seven stripped columns, type codes decoded, unknown codes and placeholder years dropped."""
    stripped = raw.select(*[strip(c).alias(c) for c in AIRCRAFT_COLUMNS])
    decoded = stripped.select(
        *[c for c in AIRCRAFT_COLUMNS if c not in ("type_aircraft", "type_engine")],
        decode_codes("type_aircraft", AIRCRAFT_TYPES).alias("type_aircraft"),
        decode_codes("type_engine", ENGINE_TYPES).alias("type_engine"))
    return filter_not_in(drop_null_rows(decoded), "year_mfr", BAD_YEARS).select(*AIRCRAFT_COLUMNS)


def clean_airports(raw: DataFrame, country: str = "United States") -> DataFrame:
    """Airports of one country that have an IATA code."""
    return raw.where((F.col("iata") != "\\N") & (F.col("country") == country))


def clean_flights(raw: DataFrame) -> DataFrame:
    """Delay-cause columns dropped, reasons decoded, date built, clocks formatted,
    registry key taken from the tail number; one narrow select."""
    flights = drop_columns(raw, last=5)
    return flights.select(
        format_date(date_from_parts("YEAR", "MONTH", "DAY")).alias("date"),
        F.col("AIRLINE").alias("airline"), F.col("FLIGHT_NUMBER").alias("flight_number"),
        slice_text("TAIL_NUMBER", 2, 5).alias("n_number"),
        F.col("ORIGIN_AIRPORT").alias("origin_airport"), F.col("DESTINATION_AIRPORT").alias("destination_airport"),
        format_clock("SCHEDULED_DEPARTURE").alias("sched_dep"), format_clock("DEPARTURE_TIME").alias("dep_time"),
        F.col("DEPARTURE_DELAY").alias("departure_delay"), F.col("TAXI_OUT").alias("taxi_out"),
        format_clock("WHEELS_OFF").alias("wheels_off"), F.col("SCHEDULED_TIME").alias("scheduled_time"),
        F.col("ELAPSED_TIME").alias("elapsed_time"), F.col("AIR_TIME").alias("air_time"),
        F.col("DISTANCE").alias("distance"), format_clock("WHEELS_ON").alias("wheels_on"),
        F.col("TAXI_IN").alias("taxi_in"), format_clock("SCHEDULED_ARRIVAL").alias("sched_arr"),
        format_clock("ARRIVAL_TIME").alias("arr_time"), F.col("ARRIVAL_DELAY").alias("arrival_delay"),
        F.col("DIVERTED").alias("diverted"), F.col("CANCELLED").alias("cancelled"),
        replace_values("CANCELLATION_REASON", CANCELLATION_REASONS).alias("cancellation_reason"),
    )


# Star tables ---------------------------------------------------------------------------

def dim_aircraft(clean: DataFrame) -> DataFrame:
    return clean.select("n_number", "serial_number", F.col("mfr_model_code").alias("aircraft_mfr_model_code"),
                        F.col("eng_mfr_code").alias("engine_mfr_code")).distinct()


def dim_airlines(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("iata_code").alias("iata_airline_code"), F.col("airline").alias("airline_name")).distinct()


def dim_airports(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("iata").alias("iata_airport_code"), F.col("name").alias("airport_name"), "city",
                        "latitude", "longitude", "altitude").distinct()


def flight_dates(raw: DataFrame) -> DataFrame:
    """Distinct valid dates of the flight records."""
    return (raw.select(date_from_parts("YEAR", "MONTH", "DAY").alias("date")).where(F.col("date").isNotNull())
            .distinct())


def dim_flight_dates(raw: DataFrame) -> DataFrame:
    """Every flight date with year, month, day and weekday (Sunday = 0)."""
    return flight_dates(raw).select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                                    F.dayofmonth("date").alias("day"),
                                    weekday_number("date", "sunday0").alias("weekday"))


def dim_clock_times(clean: DataFrame) -> DataFrame:
    """Clock values of the six time columns, pooled in one scan; blanks left out."""
    times = union_columns(clean, list(CLOCKS.values()), "time").where(F.col("time") != "")
    hour, minute = split_clock("time")
    return times.select("time", hour.alias("hour"), minute.alias("minute"))


def fact_flights(clean: DataFrame, aircraft: DataFrame, how: str = "inner") -> DataFrame:
    """Cleaned flights with a cleaned aircraft (``how='left'`` keeps the others), an id and
    three aircraft attributes."""
    attrs = aircraft.select("n_number", F.col("year_mfr").alias("aircraft_manufacture_year"),
                            F.col("type_aircraft").alias("aircraft_type"), F.col("type_engine").alias("engine_type"))
    joined = clean.join(attrs, "n_number", how)
    shaped = joined.select(
        F.to_date("date", "yyyy-MM-dd").alias("date"), F.col("airline").alias("iata_airline_code"),
        "flight_number", "n_number", "origin_airport", "destination_airport",
        F.col("sched_dep").alias("scheduled_departure"), F.col("dep_time").alias("departure_time"),
        "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time", "distance",
        "wheels_on", "taxi_in", F.col("sched_arr").alias("scheduled_arrival"),
        F.col("arr_time").alias("arrival_time"), "arrival_delay", "diverted", "cancelled", "cancellation_reason",
        "aircraft_manufacture_year", "aircraft_type", "engine_type")
    return row_ids(shaped, "flight_id", ["date", "iata_airline_code", "flight_number", "scheduled_departure",
                                         "n_number"]).select(*FACT_COLUMNS)


def flights_by_airport_month(fact: DataFrame) -> DataFrame:
    """Flights, cancellations and mean arrival delay per origin airport and month of the fact."""
    return fact.groupBy("origin_airport", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled") == "1").alias("cancellations"),
        F.avg(parse_integer("arrival_delay")).alias("mean_arrival_delay"))


def aircraft_delay_carryover(records: DataFrame, late: int = 15) -> DataFrame:
    """Per airline, how late arrivals of an aircraft carry over into its next departure on the same day.

    A connection is two legs in a row of one aircraft and day that meet at an airport and have both
    delays; it counts for the airline of the second.  Repeated records count as one, and different
    legs with one scheduled departure are left out, since their order is unknown.  All steps share one
    shuffle by aircraft and day, which hold a few legs each.
    """
    day = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    row = F.struct(*records.columns)
    legs = (records.where(F.col("TAIL_NUMBER").isNotNull() & ~F.col("CANCELLED").eqNullSafe("1"))
            .repartition(*day).groupBy(*day, "SCHEDULED_DEPARTURE").agg(F.min(row).alias("leg"), F.max(row).alias("last"))
            .where(F.col("leg").eqNullSafe(F.col("last"))))
    before = F.lag("leg").over(Window.partitionBy(*day).orderBy("SCHEDULED_DEPARTURE"))
    arrival, departure = parse_integer("before.ARRIVAL_DELAY", "bigint"), parse_integer("leg.DEPARTURE_DELAY", "bigint")
    connections = (legs.select(*day, "leg", before.alias("before"))
                   .where(F.col("before.DESTINATION_AIRPORT") == F.col("leg.ORIGIN_AIRPORT"))
                   .select(F.col("leg.AIRLINE").alias("airline"), arrival.alias("arrival"), departure.alias("departure"))
                   .dropna(subset=["arrival", "departure"]))
    was_late = F.col("arrival") > late
    return connections.groupBy("airline").agg(
        F.count(F.lit(1)).alias("connections"), F.avg("arrival").alias("mean_arrival_delay"),
        F.avg("departure").alias("mean_departure_delay"), F.count_if(was_late).alias("late_arrivals"),
        F.count_if(was_late & (F.col("departure") > late)).alias("late_departures"))


def flights_star(records: DataFrame, registry: DataFrame, airports: DataFrame, airlines: DataFrame) -> dict[str, DataFrame]:
    clean = clean_flights(records)
    aircraft = clean_aircraft(registry)
    return {
        "flights": fact_flights(clean, aircraft),
        "aircraft": dim_aircraft(aircraft),
        "airlines": dim_airlines(airlines),
        "airports": dim_airports(clean_airports(airports)),
        "date": dim_flight_dates(records),
        "time": dim_clock_times(clean),
    }


def star_checks(star: dict[str, DataFrame], expected_dates: int = 365) -> DataFrame:
    """Unique flights, no NULL dimension keys or airline names, a complete year of dates."""
    return combine([
        check_unique(star["flights"], ["date", "iata_airline_code", "flight_number", "scheduled_departure",
                                       "scheduled_arrival"], "flights.unique"),
        check_not_null(star["aircraft"], ["n_number"], "aircraft"),
        check_not_null(star["airlines"], ["iata_airline_code", "airline_name"], "airlines"),
        check_not_null(star["airports"], ["iata_airport_code"], "airports"),
        check_not_null(star["date"], ["date"], "date"),
        check_not_null(star["time"], ["time"], "time"),
        check_row_count(star["date"], expected_dates, "date.rows"),
    ])


def build_flights_star(spark: SparkSession, records: DataFrame, registry: DataFrame, airports: DataFrame,
                       airlines: DataFrame, output: str, strict: bool = False) -> tuple[dict[str, str], DataFrame]:
    """Write cleaned intermediates and the six star tables (sorted by their sort keys),
    then check the stored star.  Returns the table folders and the check report."""
    base = output.rstrip("/")
    write_parquet(clean_flights(records), f"{base}/clean/flights")
    write_parquet(clean_aircraft(registry), f"{base}/clean/aircraft")
    write_parquet(clean_airports(airports), f"{base}/clean/airports")
    clean = spark.read.parquet(f"{base}/clean/flights")
    aircraft = spark.read.parquet(f"{base}/clean/aircraft")
    tables = {
        "flights": fact_flights(clean, aircraft),
        "aircraft": dim_aircraft(aircraft),
        "airlines": dim_airlines(airlines),
        "airports": dim_airports(spark.read.parquet(f"{base}/clean/airports")),
        "date": dim_flight_dates(records),
        "time": dim_clock_times(clean),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{base}/star/{name}"
        if name == "flights":
            # flight_id carries the partition index in its high bits and rises within each
            # partition, so the partitions written in order are already sorted by it
            write_parquet(df, paths[name])
        else:
            write_sorted(df, paths[name], SORT_KEYS[name])
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    return paths, enforce(star_checks(stored), strict)


# Profiles and checks of the raw records ------------------------------------------------

def cancelled_but_arrived(records: DataFrame) -> DataFrame:
    return records.where((F.col("CANCELLED") == "1") & F.col("ARRIVAL_TIME").isNotNull()).select(
        "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "CANCELLATION_REASON",
        "ARRIVAL_TIME")


def missing_flight_dates(records: DataFrame, year: int = 2015) -> DataFrame:
    """Days of the calendar year with no flight record."""
    spark = records.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31))))
                                     .alias("date"))
    return calendar.join(flight_dates(records), "date", "left_anti")


FLIGHT_KEY = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE"]


def flight_key_duplicates(records: DataFrame) -> DataFrame:
    return duplicate_groups(records, FLIGHT_KEY, "rows")


def flight_duplicate_rows(records: DataFrame, strict: bool = False) -> DataFrame:
    summary = duplicate_row_summary(records)
    if strict:
        dups = summary.first()["duplicate_rows"]
        if dups:
            raise QualityCheckError(f"{dups} whole-row duplicates in the flight records")
    return summary


def airline_value_counts(records: DataFrame) -> DataFrame:
    return profile.value_counts(records, "AIRLINE", name="flights").select(
        F.col("AIRLINE").alias("airline"), "flights")


def aircraft_repeated_keys(registry: DataFrame) -> DataFrame:
    return profile.count_repeated_keys(registry, strip("n_number"))


def approx_delay_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of arrival delays per airline from mergeable quantile sketches
    (rank error at most 1/accuracy of the airline's count); answers are observed delays."""
    delay = parse_integer("ARRIVAL_DELAY", "int")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (records.where(delay.isNotNull()).groupBy(F.col("AIRLINE").alias("airline"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("airline", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def arrival_delay_fit(records: DataFrame) -> DataFrame:
    """How departure delay, taxiing out and distance explain late arrivals, as a least-squares fit over all flights that have them."""
    names = ["ARRIVAL_DELAY", "DEPARTURE_DELAY", "TAXI_OUT", "DISTANCE"]
    numbers = records.select(*[parse_integer(c, "bigint").alias(c) for c in names])
    return profile.least_squares(numbers, names[0], names[1:]).withColumnRenamed("rows", "flights")


def airport_numbers(records: DataFrame) -> DataFrame:
    """(``airport_number``, ``iata_code``, ``votes``, ``flights``): the letter code behind every five-digit airport number.

    Months delivered with numbers fly the schedules of the other months.  A schedule votes for a code if both have been its
    origin, and once more if both have been its destination; the first code in the alphabet wins a tie.
    """
    number, code = F.col("airport").rlike(r"\A[0-9]{5}\z"), F.col("airport").rlike(r"\A[A-Z]{3}\z")
    schedule = ["AIRLINE", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE", "end"]
    ends = records.select(*schedule[:3], F.posexplode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("end", "airport")).distinct()
    votes = (ends.where(number).withColumnRenamed("airport", "airport_number").join(ends.where(code).withColumnRenamed("airport", "iata_code"), schedule)
             .groupBy("airport_number", "iata_code").agg(F.count("*").alias("votes")))
    best = votes.groupBy("airport_number").agg(F.min(F.struct((-F.col("votes")).alias("minus"), "iata_code")).alias("best"))
    flights = (records.select(F.explode(F.array_distinct(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))).alias("airport")).where(number)
               .groupBy(F.col("airport").alias("airport_number")).agg(F.count("*").alias("flights")))
    return flights.join(best, "airport_number", "left").select(
        "airport_number", "best.iata_code", F.coalesce(-F.col("best.minus"), F.lit(0)).alias("votes"), "flights")


def repair_airport_numbers(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """The flight records with airport numbers replaced by their codes; numbers without one stay."""
    for end in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        known = numbers.where("iata_code IS NOT NULL").select(F.col("airport_number").alias(end), F.col("iata_code").alias("code"))
        records = records.join(known, end, "left").withColumn(end, F.coalesce("code", end)).drop("code")
    return records.select(*FLIGHT_COLUMNS)


# Analyst reports over the star ----------------------------------------------------------

def cancellation_summary(clean: DataFrame) -> DataFrame:
    """Cancelled flights per airline and decoded reason, with the airline's flight count and
    the cancellation rate; one aggregation pass, then a join of two per-airline aggregates."""
    per_airline = clean.groupBy("airline").agg(F.count(F.lit(1)).alias("airline_flights"))
    cancelled = (clean.where(F.col("cancelled") == "1")
                 .groupBy("airline", F.col("cancellation_reason").alias("reason"))
                 .agg(F.count(F.lit(1)).alias("cancelled")))
    return cancelled.join(per_airline, "airline").select(
        "airline", "reason", "cancelled", "airline_flights",
        (F.col("cancelled") / F.col("airline_flights")).alias("rate"))


def delay_by_aircraft_type(fact: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Flights, mean arrival delay and flights arriving more than ``late_minutes`` late, per
    aircraft type and engine type of the enriched fact (delays read as integers)."""
    delay = parse_integer("arrival_delay", "int")
    return fact.groupBy("aircraft_type", "engine_type").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(delay).alias("mean_arrival_delay"),
        F.count_if(delay > late_minutes).alias("late_flights"))


# Jobs -------------------------------------------------------------------------------

def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "flight_records")


def flights_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, store and check the star; return the stored fact."""
    out = work_dir(spark, "flights_star")
    paths, report = build_flights_star(
        spark, _records(spark, tables_dir), _read(spark, tables_dir, "aircraft_registry"),
        _read(spark, tables_dir, "airports"), _read(spark, tables_dir, "airlines"), out)
    write_parquet(report, f"{out}/checks")
    return spark.read.parquet(paths["flights"])


def flights_star_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = flights_star(_records(spark, tables_dir), _read(spark, tables_dir, "aircraft_registry"),
                        _read(spark, tables_dir, "airports"), _read(spark, tables_dir, "airlines"))
    return star_checks(star)


def clean_aircraft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_aircraft(_read(spark, tables_dir, "aircraft_registry"))


def clean_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_airports(_read(spark, tables_dir, "airports"))


def clean_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_flights(_records(spark, tables_dir))


def dim_aircraft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_aircraft(clean_aircraft(_read(spark, tables_dir, "aircraft_registry")))


def dim_airlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_airlines(_read(spark, tables_dir, "airlines"))


def dim_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_airports(clean_airports(_read(spark, tables_dir, "airports")))


def dim_flight_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_flight_dates(_records(spark, tables_dir))


def dim_clock_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_clock_times(clean_flights(_records(spark, tables_dir)))


def fact_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_flights(clean_flights(_records(spark, tables_dir)),
                        clean_aircraft(_read(spark, tables_dir, "aircraft_registry")))


def flights_by_airport_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_by_airport_month(fact_flights_job(spark, tables_dir))


def aircraft_delay_carryover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft_delay_carryover(_records(spark, tables_dir))


def flight_schema_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_schema(_records(spark, tables_dir))


def flight_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_nulls(_records(spark, tables_dir))


def flight_distinct_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct(_records(spark, tables_dir))


def airline_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_value_counts(_records(spark, tables_dir))


def aircraft_repeated_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aircraft_repeated_keys(_read(spark, tables_dir, "aircraft_registry"))


def flight_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_duplicate_rows(_records(spark, tables_dir))


def cancelled_but_arrived_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancelled_but_arrived(_records(spark, tables_dir))


def missing_flight_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_flight_dates(_records(spark, tables_dir))


def flight_key_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_key_duplicates(_records(spark, tables_dir))


def approx_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_delay_quantiles(_records(spark, tables_dir))


def arrival_delay_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delay_fit(_records(spark, tables_dir))


def airport_number_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the airport numbers with their codes and the repaired flight records; return the numbers."""
    records, out = _records(spark, tables_dir), work_dir(spark, "airport_number_repair")
    write_parquet(airport_numbers(records), f"{out}/airport_numbers")
    numbers = spark.read.parquet(f"{out}/airport_numbers")
    write_parquet(repair_airport_numbers(records, numbers), f"{out}/flight_records")
    return numbers


def cancellation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_summary(clean_flights(_records(spark, tables_dir)))


def delay_by_aircraft_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_by_aircraft_type(fact_flights_job(spark, tables_dir))


# Cross-check SQL: the same results in DuckDB dialect, over the raw tables registered as views ------

_STRIP_SQL = "regexp_replace({c}, '^[\\s\\x{{00a0}}]+|[\\s\\x{{00a0}}]+$', '', 'g')"

CLEAN_AIRCRAFT_SQL = """WITH s AS (SELECT """ + ", ".join(
    _STRIP_SQL.format(c=c) + f" AS {c}" for c in AIRCRAFT_COLUMNS) + """ FROM aircraft_registry)
SELECT n_number, serial_number, mfr_model_code, eng_mfr_code, year_mfr,
  CASE type_aircraft """ + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in AIRCRAFT_TYPES.items()) + """ END AS type_aircraft,
  CASE type_engine """ + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ENGINE_TYPES.items()) + """ END AS type_engine
FROM s WHERE type_aircraft IN (""" + ", ".join(f"'{k}'" for k in AIRCRAFT_TYPES) + """)
  AND type_engine IN (""" + ", ".join(f"'{k}'" for k in ENGINE_TYPES) + """)
  AND year_mfr NOT IN ('', '0', '195', '196', '197', '199')
  AND n_number IS NOT NULL AND serial_number IS NOT NULL AND mfr_model_code IS NOT NULL
  AND eng_mfr_code IS NOT NULL AND year_mfr IS NOT NULL"""

DIM_AIRCRAFT_SQL = f"""SELECT DISTINCT n_number, serial_number, mfr_model_code AS aircraft_mfr_model_code,
       eng_mfr_code AS engine_mfr_code FROM ({CLEAN_AIRCRAFT_SQL})"""

CLEAN_AIRPORTS_SQL = "SELECT * FROM airports WHERE iata <> '\\N' AND country = 'United States'"

DIM_AIRPORTS_SQL = f"""SELECT DISTINCT iata AS iata_airport_code, name AS airport_name, city, latitude, longitude,
       altitude FROM ({CLEAN_AIRPORTS_SQL})"""

DIM_AIRLINES_SQL = "SELECT DISTINCT iata_code AS iata_airline_code, airline AS airline_name FROM airlines"

_DATES_SQL = ("SELECT DISTINCT TRY_CAST(YEAR || '-' || lpad(MONTH, 2, '0') || '-' || lpad(DAY, 2, '0') AS DATE) "
              "AS date FROM flight_records")

DIM_FLIGHT_DATES_SQL = f"""SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS weekday
FROM ({_DATES_SQL}) WHERE date IS NOT NULL"""

MISSING_FLIGHT_DATES_SQL = f"""SELECT CAST(d AS DATE) AS date
FROM generate_series(DATE '2015-01-01', DATE '2015-12-31', INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM ({_DATES_SQL}) WHERE date IS NOT NULL)"""

DIM_CLOCK_TIMES_SQL = """WITH t AS (""" + " UNION ".join(
    f"SELECT substr({c}, 1, 2) || ':' || substr({c}, 3, 2) AS time FROM flight_records WHERE {c} IS NOT NULL"
    for c in CLOCKS) + """)
SELECT DISTINCT time, substr(time, 1, 2) AS hour, substr(time, 4, 2) AS minute FROM t WHERE time <> ''"""

AIRLINE_VALUE_COUNTS_SQL = """SELECT AIRLINE AS airline, count(*) AS flights FROM flight_records
WHERE AIRLINE IS NOT NULL GROUP BY AIRLINE"""

AIRCRAFT_REPEATED_KEYS_SQL = """WITH m AS (SELECT regexp_replace(n_number, '^\\s+|\\s+$', '', 'g') AS mark,
       count(*) AS n FROM aircraft_registry GROUP BY 1)
SELECT sum(n) AS rows, count(mark) AS marks, sum(n - 1) AS repeated_rows FROM m"""

FLIGHT_DUPLICATE_ROWS_SQL = """SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records))
       AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records)) AS duplicate_rows
FROM flight_records"""

CANCELLED_BUT_ARRIVED_SQL = """SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE,
       CANCELLATION_REASON, ARRIVAL_TIME FROM flight_records WHERE CANCELLED = '1' AND ARRIVAL_TIME IS NOT NULL"""

FLIGHT_KEY_DUPLICATES_SQL = """SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE, count(*) AS rows
FROM flight_records GROUP BY ALL HAVING count(*) > 1"""

_CLOCK_SQL = "coalesce(substr({c}, 1, 2) || ':' || substr({c}, 3, 2), '')"

CLEAN_FLIGHTS_SQL = """SELECT strftime(TRY_CAST(YEAR || '-' || lpad(MONTH, 2, '0') || '-' || lpad(DAY, 2, '0') AS DATE),
       '%Y-%m-%d') AS date, AIRLINE AS airline, FLIGHT_NUMBER AS flight_number, substr(TAIL_NUMBER, 2, 5) AS n_number,
       ORIGIN_AIRPORT AS origin_airport, DESTINATION_AIRPORT AS destination_airport, """ + \
    _CLOCK_SQL.format(c="SCHEDULED_DEPARTURE") + " AS sched_dep, " + _CLOCK_SQL.format(c="DEPARTURE_TIME") + \
    """ AS dep_time, DEPARTURE_DELAY AS departure_delay, TAXI_OUT AS taxi_out, """ + \
    _CLOCK_SQL.format(c="WHEELS_OFF") + """ AS wheels_off, SCHEDULED_TIME AS scheduled_time,
       ELAPSED_TIME AS elapsed_time, AIR_TIME AS air_time, DISTANCE AS distance, """ + \
    _CLOCK_SQL.format(c="WHEELS_ON") + " AS wheels_on, TAXI_IN AS taxi_in, " + \
    _CLOCK_SQL.format(c="SCHEDULED_ARRIVAL") + " AS sched_arr, " + _CLOCK_SQL.format(c="ARRIVAL_TIME") + \
    """ AS arr_time, ARRIVAL_DELAY AS arrival_delay, DIVERTED AS diverted, CANCELLED AS cancelled,
       CASE CANCELLATION_REASON """ + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CANCELLATION_REASONS.items()) + \
    """ ELSE CANCELLATION_REASON END AS cancellation_reason FROM flight_records"""

FLIGHT_SCHEMA_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", 'string' AS type, count({c}) AS non_null "
    f"FROM flight_records" for i, c in enumerate(FLIGHT_COLUMNS))

FLIGHT_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls FROM flight_records" for c in FLIGHT_COLUMNS)

FLIGHT_DISTINCT_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_values FROM flight_records" for c in FLIGHT_COLUMNS)

CANCELLATION_SUMMARY_SQL = f"""WITH c AS ({CLEAN_FLIGHTS_SQL}),
a AS (SELECT airline, count(*) AS airline_flights FROM c GROUP BY airline)
SELECT c.airline, c.cancellation_reason AS reason, count(*) AS cancelled, a.airline_flights,
       count(*) / a.airline_flights AS rate
FROM c JOIN a ON c.airline = a.airline WHERE c.cancelled = '1'
GROUP BY c.airline, c.cancellation_reason, a.airline_flights"""

DELAY_BY_AIRCRAFT_TYPE_SQL = f"""WITH c AS ({CLEAN_FLIGHTS_SQL}), k AS ({CLEAN_AIRCRAFT_SQL}),
f AS (SELECT k.type_aircraft AS aircraft_type, k.type_engine AS engine_type,
             CASE WHEN regexp_full_match(trim(c.arrival_delay), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(c.arrival_delay) AS INTEGER) END AS d
      FROM c JOIN k ON c.n_number = k.n_number)
SELECT aircraft_type, engine_type, count(*) AS flights, avg(d) AS mean_arrival_delay,
       count(*) FILTER (WHERE d > 15) AS late_flights
FROM f GROUP BY aircraft_type, engine_type"""

FLIGHTS_STAR_CHECKS_SQL = f"""WITH c AS ({CLEAN_FLIGHTS_SQL}), k AS ({CLEAN_AIRCRAFT_SQL}),
f AS (SELECT c.* FROM c JOIN k ON c.n_number = k.n_number),
g AS (SELECT count(*) AS n FROM f GROUP BY date, airline, flight_number, sched_dep, sched_arr),
aircraft AS ({DIM_AIRCRAFT_SQL}), airlines_d AS ({DIM_AIRLINES_SQL}), airports_d AS ({DIM_AIRPORTS_SQL}),
dates AS ({DIM_FLIGHT_DATES_SQL}), times AS ({DIM_CLOCK_TIMES_SQL}),
r AS (
  SELECT 'flights.unique' AS "check", (SELECT count(*) FROM g WHERE n > 1) AS observed, 0 AS expected
  UNION ALL SELECT 'aircraft.n_number', (SELECT count(*) FROM aircraft WHERE n_number IS NULL), 0
  UNION ALL SELECT 'airlines.iata_airline_code', (SELECT count(*) FROM airlines_d WHERE iata_airline_code IS NULL), 0
  UNION ALL SELECT 'airlines.airline_name', (SELECT count(*) FROM airlines_d WHERE airline_name IS NULL), 0
  UNION ALL SELECT 'airports.iata_airport_code', (SELECT count(*) FROM airports_d WHERE iata_airport_code IS NULL), 0
  UNION ALL SELECT 'date.date', (SELECT count(*) FROM dates WHERE date IS NULL), 0
  UNION ALL SELECT 'time.time', (SELECT count(*) FROM times WHERE time IS NULL), 0
  UNION ALL SELECT 'date.rows', (SELECT count(*) FROM dates), 365)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       observed = expected AS passed FROM r"""

FLIGHTS_BY_AIRPORT_MONTH_SQL = f"""SELECT f.origin_airport, CAST(year(CAST(f.date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(f.date AS DATE)) AS INTEGER) AS month, count(*) AS flights,
       count(*) FILTER (f.cancelled = '1') AS cancellations,
       avg(CASE WHEN regexp_full_match(trim(f.arrival_delay), '[+-]?[0-9]+') THEN CAST(trim(f.arrival_delay) AS INTEGER) END)
         AS mean_arrival_delay
FROM ({CLEAN_FLIGHTS_SQL}) f JOIN ({CLEAN_AIRCRAFT_SQL}) a USING (n_number) GROUP BY ALL"""

AIRCRAFT_DELAY_CARRYOVER_SQL = """WITH legs AS (
  SELECT *, count(*) OVER (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE) AS same
  FROM (SELECT DISTINCT * FROM flight_records) WHERE TAIL_NUMBER IS NOT NULL AND CANCELLED IS DISTINCT FROM '1'),
pairs AS (
  SELECT AIRLINE AS airline, ORIGIN_AIRPORT AS origin, DEPARTURE_DELAY AS departure, lag(ARRIVAL_DELAY) OVER day AS arrival,
         lag(DESTINATION_AIRPORT) OVER day AS destination
  FROM legs WHERE same = 1 WINDOW day AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY SCHEDULED_DEPARTURE NULLS FIRST)),
delays AS (
  SELECT airline, CASE WHEN regexp_full_match(arrival, '\\s*[+-]?[0-9]+\\s*') THEN CAST(trim(arrival) AS BIGINT) END AS arrival,
         CASE WHEN regexp_full_match(departure, '\\s*[+-]?[0-9]+\\s*') THEN CAST(trim(departure) AS BIGINT) END AS departure
  FROM pairs WHERE origin = destination)
SELECT airline, count(*) AS connections, avg(arrival) AS mean_arrival_delay, avg(departure) AS mean_departure_delay,
       count(*) FILTER (arrival > 15) AS late_arrivals, count(*) FILTER (arrival > 15 AND departure > 15) AS late_departures
FROM delays WHERE arrival IS NOT NULL AND departure IS NOT NULL GROUP BY airline"""

AIRPORT_NUMBER_REPAIR_SQL = """WITH ends AS (
  SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE, 0 AS side, ORIGIN_AIRPORT AS airport FROM flight_records
  UNION SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE, 1, DESTINATION_AIRPORT FROM flight_records),
numbers AS (SELECT DISTINCT airport FROM ends WHERE regexp_full_match(airport, '[0-9]{5}')),
votes AS (SELECT n.airport, c.airport AS code, count(*) AS votes FROM ends n JOIN ends c USING (AIRLINE, FLIGHT_NUMBER, SCHEDULED_DEPARTURE, side)
  WHERE regexp_full_match(n.airport, '[0-9]{5}') AND regexp_full_match(c.airport, '[A-Z]{3}') GROUP BY n.airport, c.airport
  QUALIFY row_number() OVER (PARTITION BY n.airport ORDER BY votes DESC, code) = 1)
SELECT airport AS airport_number, code AS iata_code, coalesce(votes, 0) AS votes,
  (SELECT count(*) FROM flight_records WHERE ORIGIN_AIRPORT = airport OR DESTINATION_AIRPORT = airport) AS flights
FROM numbers LEFT JOIN votes USING (airport)"""

ORACLES = {
    "airport_number_repair": AIRPORT_NUMBER_REPAIR_SQL,
    "aircraft_delay_carryover": AIRCRAFT_DELAY_CARRYOVER_SQL,
    "flights_by_airport_month": FLIGHTS_BY_AIRPORT_MONTH_SQL,
    "flights_star_checks": FLIGHTS_STAR_CHECKS_SQL,
    "cancellation_summary": CANCELLATION_SUMMARY_SQL,
    "delay_by_aircraft_type": DELAY_BY_AIRCRAFT_TYPE_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "flight_schema_profile": FLIGHT_SCHEMA_PROFILE_SQL,
    "flight_null_profile": FLIGHT_NULL_PROFILE_SQL,
    "flight_distinct_profile": FLIGHT_DISTINCT_PROFILE_SQL,
    "clean_aircraft": CLEAN_AIRCRAFT_SQL,
    "dim_aircraft": DIM_AIRCRAFT_SQL,
    "clean_airports": CLEAN_AIRPORTS_SQL,
    "dim_airports": DIM_AIRPORTS_SQL,
    "dim_airlines": DIM_AIRLINES_SQL,
    "dim_flight_dates": DIM_FLIGHT_DATES_SQL,
    "missing_flight_dates": MISSING_FLIGHT_DATES_SQL,
    "dim_clock_times": DIM_CLOCK_TIMES_SQL,
    "airline_value_counts": AIRLINE_VALUE_COUNTS_SQL,
    "aircraft_repeated_keys": AIRCRAFT_REPEATED_KEYS_SQL,
    "flight_duplicate_rows": FLIGHT_DUPLICATE_ROWS_SQL,
    "cancelled_but_arrived": CANCELLED_BUT_ARRIVED_SQL,
    "flight_key_duplicates": FLIGHT_KEY_DUPLICATES_SQL,
}
