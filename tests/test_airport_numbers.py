"""Airport numbers in flight records; the flights are made up for this test."""

from tessera.plans.flights import airport_numbers, repair_airport_numbers
from tessera.schemas import FLIGHT_COLUMNS, FLIGHT_RECORDS


def test_numbers_become_codes_and_unknown_ones_stay(spark):
    flight = lambda number, origin, destination: tuple(
        {"AIRLINE": "AA", "FLIGHT_NUMBER": number, "SCHEDULED_DEPARTURE": "0900", "ORIGIN_AIRPORT": origin, "DESTINATION_AIRPORT": destination}.get(c)
        for c in FLIGHT_COLUMNS)
    records = spark.createDataFrame([flight("1", "JFK", "LAX"), flight("1", "10001", "10002"), flight("2", "BOS", "LAX"), flight("2", "10001", "10002"),
                                     flight("3", "99999", "99999"), flight("3", "99999", None)], FLIGHT_RECORDS)
    numbers = airport_numbers(records)
    assert {tuple(r) for r in numbers.collect()} == {("10001", "BOS", 1, 2), ("10002", "LAX", 2, 2), ("99999", None, 0, 2)}
    repaired = repair_airport_numbers(records, numbers).select("FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").collect()
    assert sorted(map(repr, map(tuple, repaired))) == sorted(map(repr, [
        ("1", "JFK", "LAX"), ("1", "BOS", "LAX"), ("2", "BOS", "LAX"), ("2", "BOS", "LAX"), ("3", "99999", "99999"), ("3", "99999", None)]))
