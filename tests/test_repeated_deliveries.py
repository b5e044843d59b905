"""Streams over small log files: repeated deliveries and listening sessions.  The events are made up for these tests."""

import json
import os

from tessera.schemas import PLAY_LOG
from tessera.session import configure
from tessera.streaming import delivery, listening

HOUR = 3_600_000
START = 1_541_030_400_000


def _event(ts, user="7", song="a", **more):
    return {"ts": ts, "userId": user, "song": song, "artist": "x", "page": "NextSong", "sessionId": 1, "itemInSession": 0, "length": 1.5, **more}


def _deliver(folder, number, events):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number:03}.json")
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(json.dumps(e) + "\n" for e in events)
    os.utime(path, (1_600_000_000 + number,) * 2)


def test_an_event_counts_once_however_often_it_arrives(spark, scratch):
    configure(spark)
    source, load = f"{scratch}/in", lambda n=None: delivery.load_events_once(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", 1, n)
    days = [[_event(START + d * 24 * HOUR + i, song=s) for i in range(3) for s in ("a", None, "")] for d in range(4)]
    arrivals = [days[0] + days[0][:2], days[1], days[0], days[2] + days[0][:1], days[3], days[1]]
    for number, events in enumerate(arrivals):
        _deliver(source, number, events)
    load(2)
    load()
    _deliver(source, 9, days[0] + [_event(START, length=2.5)])
    load()
    load()
    got = delivery.read_events(spark, f"{scratch}/out").collect()
    assert len(got) == 4 * 9 + 1 and len(set(got)) == len(got)


def test_sessions_are_written_once_when_they_are_over(spark, scratch):
    configure(spark)
    half = HOUR // 2
    first = [_event(START), _event(START + half, song="b"), _event(START + 2 * half + 1, song="c"), _event(START, user=""), _event(START, user="8", page="Home")]
    late = [_event(START + half - 5, song=None), _event(START + half, song="b", file_path="again")]
    later = [_event(START + 80 * HOUR, song="d")]
    run = lambda: listening.write_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp")
    found = lambda df: sorted((r.user_id, r.started_at.timestamp(), r.ended_at.timestamp(), r.plays, tuple(r.songs)) for r in df.collect())
    for number, events in enumerate([first, late]):
        _deliver(f"{scratch}/in", number, events)
    run()
    assert found(listening.read_sessions(spark, f"{scratch}/out")) == []
    _deliver(f"{scratch}/in", 2, later)
    run()
    start = START / 1000
    over = [(7, start, start + 1800, 3, ("a", None, "b")), (7, start + 3600.001, start + 3600.001, 1, ("c",))]
    assert found(listening.read_sessions(spark, f"{scratch}/out")) == over
    _deliver(f"{scratch}/in", 3, [{"ts": START + 999 * HOUR, "page": listening.END_OF_LOG}])
    run()
    everything = over + [(7, start + 80 * 3600, start + 80 * 3600, 1, ("d",))]
    assert found(listening.read_sessions(spark, f"{scratch}/out")) == everything
    log = spark.read.schema(PLAY_LOG).json([f"{scratch}/in/00{i}.json" for i in range(3)])
    assert found(listening.listening_sessions(log)) == everything


def test_events_are_told_apart_by_every_column(spark):
    rows = [dict(dict.fromkeys(delivery.EVENT_COLUMNS), ts=1, **more) for more in (  # made-up events
        {}, {"artist": ""}, {"artist": "null"}, {"song": ""}, {"artist": "a", "song": "b"}, {"artist": "b", "song": "a"}, {"length": 0.0}, {"length": -0.0})]
    events = spark.createDataFrame([tuple(r[c] for c in delivery.EVENT_COLUMNS) for r in rows], ", ".join(delivery._STORED.split(", ")[:len(delivery.EVENT_COLUMNS)]))
    keys = [bytes(r[0]) for r in events.select(delivery.event_key()).collect()]
    assert len(set(keys)) == len(rows) - 1 and keys[-1] == keys[-2] and {len(k) for k in keys} == {16}
