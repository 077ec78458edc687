"""Envelope ingest on posts the test builds, including odd headers."""

import json
from datetime import datetime

from shoplake.plans.ingest import append_once, envelope_rows


def test_envelope_fields(spark, scratch_dir):
    # Made-up browser posts and request headers.
    posts = [
        (datetime(2026, 8, 1, 10, 0, 0), "GTM-1", "view_item",
         json.dumps({"event_name": "hack", "event_location": {"country": "Peru"},
                     "timestamp": "1999", "user_id": "u1", "ecommerce": {"items": [{"item_id": "p1"}], "user_id": "zz",
                                                                         "value": 9.5}}),
         "https://shop.example/products/x-1?ref=a", None, "Drill", "1x1", None, "198.51.100.7",
         {"user-agent": "UA/1", "x-forwarded-for": " 203.0.113.9 , 10.0.0.1", "accept-language": "de-CH,de;q=0.9",
          "sec-ch-ua-platform": '"Linux"', "sec-ch-ua-mobile": "?1", "x-forwarded-country": "Switzerland"}),
        (datetime(2026, 8, 1, 10, 0, 1), "GTM-1", "page_view", json.dumps({"language": "fr-FR"}), "", *[None] * 4, "198.51.100.7", {}),
        (datetime(2026, 8, 1, 10, 0, 3), "GTM-1", "page_view", '{"a":1}] trailing', *[None] * 6, {}),
        (datetime(2026, 8, 1, 10, 0, 2), "GTM-1", "page_view", "{} trailing", *[None] * 6, {"sec-ch-ua-model": '""'}),
    ]
    df = envelope_rows(_posts(posts, spark))
    rows = df.orderBy("ingestion_time").collect()
    a, b = rows
    pa = json.loads(a.eventData)
    assert a.request_path == "/products/x-1" and a.visitor_region == "Peru" and pa_location(a) == {"country": "Peru"}
    assert pa["event_name"] == "view_item" and pa["timestamp"].startswith("2026-08-01T10:00:00")
    assert pa["ecommerce"] == {"items": [{"item_id": "p1"}], "user_id": "zz", "value": 9.5}
    assert pa["user_id"] == "u1" and pa["items"] == [{"item_id": "p1"}] and pa["value"] == 9.5
    assert pa["ip_override"] == "203.0.113.9" and pa["language"] == "de-CH"
    assert pa["client_hints"]["platform"] == "Linux" and pa["client_hints"]["mobile"] is True
    assert pa["event_id"].startswith(str(a.ingestion_time) + "_")
    pb = json.loads(b.eventData)
    assert pb["language"] == "fr-FR" and b.request_path == "/gtm" and "client_hints" not in pb
    assert pb["ip_override"] == "198.51.100.7" and pa["ga_session_number"] == 1 and pa["page_title"] == "Drill"
    again = envelope_rows(_posts(posts, spark)).orderBy("ingestion_time").collect()
    assert [json.loads(r.eventData)["event_id"] for r in again] == [json.loads(r.eventData)["event_id"] for r in rows]

    table = scratch_dir + "/raw"
    append_once(df, table, "b1")
    append_once(df, table, "b1")
    append_once(df, table, "b2")
    assert spark.read.parquet(table).count() == 2 * len(rows)


def pa_location(row):
    return json.loads(row.eventData)["event_location"]


def _posts(rows, spark):
    from shoplake.plans.ingest import POST_SCHEMA
    return spark.createDataFrame(rows, POST_SCHEMA)
