"""Building small feed folders for tests, one Parquet table per feed."""

from __future__ import annotations

from launchlake.schemas import FEED_SCHEMAS


def rocket(ord, rocket_id, weights=(("leo", 100.0),), active=True, company="Orbital Co", country="Utopia",
           name=None, mass=500000.0):
    pw = [{"id": i, "kg": kg, "lb": None} for i, kg in weights] if weights is not None else None
    return (ord, rocket_id, name or rocket_id.title(), active, company, country,
            {"kg": mass} if mass is not None else None, pw)


def core(ord, serial, status="active", original="2019-03-01T12:00:00.000Z", reuse=0):
    return (ord, serial, status, original, reuse)


def location(lat, lon, name="Site", region="Region"):
    return {"name": name, "region": region, "latitude": lat, "longitude": lon}


def launchpad(ord, site_id, lat, lon, status="active", attempted=10, successful=5, name=None):
    return (ord, site_id, name or f"Pad {site_id}", status, attempted, successful, location(lat, lon))


def landpad(ord, pad_id, lat, lon, landing_type="ASDS", status="active", attempted=4, successful=3):
    return (ord, pad_id, f"Zone {pad_id}", status, landing_type, attempted, successful, location(lat, lon))


def payload(ord, payload_id, customers=("Agency",), mass=100.0, manufacturer="Maker", nationality="Utopia",
            payload_type="Satellite"):
    return (ord, payload_id, payload_type, list(customers) if customers is not None else None, nationality, mass,
            manufacturer)


def mission(ord, mission_id, payload_ids, name="Mission"):
    return (ord, mission_id, name, list(payload_ids) if payload_ids is not None else None)


def launch(ord, name, rocket_id, site_id, cores, payloads=(), date="2020-01-01T00:00:00.000Z", success=True,
           static=None):
    """``cores``: (serial, landing_vehicle, land_success, landing_intent) tuples."""
    core_structs = [
        {"core_serial": s, "landing_vehicle": v, "land_success": ok, "landing_intent": i} for s, v, ok, i in cores
    ] if cores is not None else None
    return (
        ord, name, date, success, static, {"site_id": site_id},
        {
            "rocket_id": rocket_id,
            "first_stage": {"cores": core_structs},
            "second_stage": {"payloads": [{"payload_id": p} for p in payloads]},
        },
    )


def change(change_id, op, changed_at, before=None, after=None):
    """Images are (launch_name, site_id, launch_date, launch_success)."""

    def image(v):
        if v is None:
            return None
        return {"launch_name": v[0], "site_id": v[1], "launch_date": v[2], "launch_success": v[3]}

    return (change_id, op, changed_at, image(before), image(after))


def write_feeds(spark, folder: str, **rows) -> str:
    """Writes every feed (empty unless given) under ``folder``."""
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
