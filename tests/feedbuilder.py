"""Build small landed feed folders for tests.

All rows here are made up for the tests: invented operators, stops, routes
and times, including deliberately malformed values.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from feedspark.sources.landed import MEMBER_COLUMNS, TABLES

DAY = dt.date(2026, 12, 1)
LANDED = dt.datetime(2026, 12, 1, 3, 0, 0)


def schema(table: str) -> StructType:
    return StructType(
        [StructField(c, StringType()) for c in MEMBER_COLUMNS[table]]
        + [StructField("operator", StringType()), StructField("ingestion_date", DateType()),
           StructField("ingestion_timestamp", TimestampType()), StructField("src_line", LongType())]
    )


def write_feed(spark, folder: str, tables: dict[str, list[dict]], operator: str = "op_a", day: dt.date = DAY,
               landed: dt.datetime = LANDED) -> str:
    """Write each table's rows (member columns by name) as a landed table;
    src_line counts from 2 in list order unless a row gives its own."""
    os.makedirs(folder, exist_ok=True)
    for t in TABLES:
        rows = []
        for i, r in enumerate(tables.get(t, [])):
            member = [r.get(c) for c in MEMBER_COLUMNS[t]]
            rows.append(member + [r.get("operator", operator), r.get("ingestion_date", day),
                                  r.get("ingestion_timestamp", landed), r.get("src_line", i + 2)])
        spark.createDataFrame(rows, schema(t)).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


def clean_feed() -> dict[str, list[dict]]:
    """A tiny feed that fails no CRITICAL rule."""
    return {
        "agency": [{"agency_id": "AG1", "agency_name": "Test Buses", "agency_url": "https://example.test",
                    "agency_timezone": "Europe/Dublin"}],
        "stops": [
            {"stop_id": "S1", "stop_name": "First Street", "stop_lat": "53.30", "stop_lon": "-6.20"},
            {"stop_id": "S2", "stop_name": "Second Street", "stop_lat": "53.40", "stop_lon": "-6.30"},
            {"stop_id": "S3", "stop_name": "Third Street", "stop_lat": "53.50", "stop_lon": "-6.40"},
        ],
        "routes": [
            {"route_id": "R1", "agency_id": "AG1", "route_short_name": "1", "route_long_name": "One", "route_type": "3"},
        ],
        "trips": [
            {"trip_id": "T1", "route_id": "R1", "service_id": "SVC1", "direction_id": "0", "shape_id": "SH1"},
            {"trip_id": "T2", "route_id": "R1", "service_id": "SVC1", "direction_id": "1", "shape_id": "SH1"},
        ],
        "stop_times": [
            {"trip_id": "T1", "stop_id": "S1", "stop_sequence": "1", "arrival_time": "08:00:00", "departure_time": "08:00:00"},
            {"trip_id": "T1", "stop_id": "S2", "stop_sequence": "2", "arrival_time": "08:10:00", "departure_time": "08:10:00"},
            {"trip_id": "T1", "stop_id": "S3", "stop_sequence": "3", "arrival_time": "08:20:00", "departure_time": "08:20:00"},
            {"trip_id": "T2", "stop_id": "S3", "stop_sequence": "1", "arrival_time": "09:00:00", "departure_time": "09:00:00"},
            {"trip_id": "T2", "stop_id": "S1", "stop_sequence": "2", "arrival_time": "09:20:00", "departure_time": "09:21:00"},
        ],
        "calendar": [
            {"service_id": "SVC1", "monday": "1", "tuesday": "1", "wednesday": "1", "thursday": "1", "friday": "1",
             "saturday": "0", "sunday": "0", "start_date": "20260101", "end_date": "20261231"},
        ],
        "calendar_dates": [{"service_id": "SVC1", "date": "20260317", "exception_type": "2"}],
        "shapes": [
            {"shape_id": "SH1", "shape_pt_lat": "53.30", "shape_pt_lon": "-6.20", "shape_pt_sequence": "1"},
            {"shape_id": "SH1", "shape_pt_lat": "53.50", "shape_pt_lon": "-6.40", "shape_pt_sequence": "2"},
        ],
    }
