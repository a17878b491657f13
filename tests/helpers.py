"""Builders for small hand-made inputs."""

import datetime as dt
import json

from velostar import schemas

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed(spark, messages):
    """A feed DataFrame from (seq, enqueued_at text, body) with body as str, bytes or object."""
    out = []
    for seq, at, body in messages:
        if not isinstance(body, (str, bytes)):
            body = json.dumps(body)
        if isinstance(body, str):
            body = body.encode("utf-8")
        out.append((seq, ts(at), bytearray(body)))
    return spark.createDataFrame(out, schemas.FEED_SCHEMA)


def station(sid, lat=45.0, lon=-73.0, free=5, empty=5, last_updated=1772409600, **extra):
    ex = {"uid": "u", "number": 1, "renting": True, "returning": True,
          "last_updated": last_updated, "address": "a", "slots": 10, "normal_bikes": free,
          "ebikes": 0, "has_ebikes": False}
    ex.update(extra)
    return {"id": sid, "name": f"Dock {sid}", "latitude": lat, "longitude": lon,
            "free_bikes": free, "empty_slots": empty, "extra": ex}


def snapshot(network_id, stations, city="Town", country="US"):
    return {"network": {"id": network_id, "name": network_id,
                        "location": {"city": city, "country": country},
                        "company": ["Op"], "stations": stations}}
