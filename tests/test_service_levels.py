"""Days of service, timetable comparison, rule switches and stored metrics on made-up feeds."""

import datetime as dt

from feedbuilder import DAY, clean_feed, write_feed
from feedspark.plans import analytics_jobs, pipeline_jobs, validation_jobs


def test_service_levels_apply_exceptions(spark, scratch_dir):
    feed = clean_feed()
    feed["calendar"][0] |= {"start_date": "20260316", "end_date": "20260323"}  # Monday to Monday
    feed["calendar_dates"] += [{"service_id": s, "date": d, "exception_type": t} for s, d, t in (
        ("SVC1", "20260321", "1"), ("SVC1", "20260321", "1"), ("SVC1", "20260317", "1"), ("SVC2", "20260322", "1"), ("SVC1", "20260322", "9"), ("SVC1", None, "2"))]
    feed["trips"].append({"trip_id": "T3", "route_id": "R2", "service_id": "SVC2"})
    days = {r.service_date.day: (r.trips, r.routes, r.departures)
            for r in analytics_jobs.daily_service_levels(spark, write_feed(spark, f"{scratch_dir}/feeds", feed)).collect()}
    assert days == {d: (2, 1, 5) for d in (16, 18, 19, 20, 21, 23)} | {22: (1, 1, 0)}


def test_timetable_changes_ignore_trip_names(spark, scratch_dir):
    folder, later = f"{scratch_dir}/feeds", DAY + dt.timedelta(days=7)
    write_feed(spark, folder, clean_feed())
    feed = clean_feed()
    for table in ("trips", "stop_times"):
        for row in feed[table]:
            row["trip_id"] += "-renamed"
    feed["stop_times"][0]["departure_time"] = "08:00:59"  # the same minute
    feed["stop_times"][1]["departure_time"] = "08:12:00"
    feed["stop_times"].append(dict(feed["stop_times"][2], stop_sequence="4"))
    write_feed(spark, folder, feed, day=later)
    assert [tuple(r) for r in analytics_jobs.timetable_changes(spark, folder).collect()] == [("op_a", later, DAY, "R1", 2, 1, 4)]


def test_rule_switch_changes_only_its_own_row(spark, scratch_dir):
    feed = clean_feed()
    feed["stops"][1]["stop_name"] = ""
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", feed), f"{scratch_dir}/lake"
    states = lambda **switch: {r.rule_code: r for r in validation_jobs.rule_config_update(spark, folder, lake_dir=lake, **switch).collect()}
    before, after = states(), states(rule_code="STOP-005", enabled=False)
    assert len(before) == 40 and before["TRIP-003"].required_files == ["calendar.txt", "calendar_dates.txt"]
    assert (before["STOP-005"].enabled, before["STOP-005"].violation_count) == (True, 1)
    assert (after["STOP-005"].enabled, after["STOP-005"].violation_count) == (False, 0)
    assert {c for c in before if before[c] != after[c]} == {"STOP-005"}
    assert after == states()


def test_metrics_are_stored_once_per_feed_version(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", clean_feed()), f"{scratch_dir}/lake"
    for _ in range(2):
        assert pipeline_jobs.record_quality_metrics(spark, folder, lake).count() == 1
    assert spark.read.parquet(f"{lake}/monitoring/quality_metrics").count() == 1


def test_peak_counts_trips_under_way_at_once(spark, scratch_dir):
    feed = clean_feed()
    feed["calendar"][0] |= {"start_date": "20260316", "end_date": "20260320"}
    # SVC2 runs on the 18th only.
    feed["calendar_dates"] += [{"service_id": "SVC2", "date": "20260318", "exception_type": "1"}]
    trips = {"T3": ("SVC2", "08:20:00", "09:10:00"), "T4": ("SVC2", "09:05:00", "25:00:00"), "T5": ("SVC1", "10:00:00", "10:00:00"), "T6": ("SVC1", None, "11:00:00")}
    for trip, (service, begin, end) in trips.items():
        feed["trips"].append({"trip_id": trip, "route_id": "R1", "service_id": service})
        feed["stop_times"] += [{"trip_id": trip, "stop_id": "S2", "stop_sequence": "9", "arrival_time": end, "departure_time": "00:00:01"},
                               {"trip_id": trip, "stop_id": "S1", "stop_sequence": "1", "arrival_time": "99:00:00", "departure_time": begin}]
    found = {r.service_date.day: (r.peak_trips, r.peak_secs, r.running_secs)
             for r in analytics_jobs.peak_vehicles(spark, write_feed(spark, f"{scratch_dir}/feeds", feed)).collect()}
    # T1 ends as T3 begins; at 09:05 T2, T3 and T4 are under way.
    usual = (1, 8 * 3600, 2400)
    assert found == {16: usual, 18: (3, 9 * 3600 + 300, 2400 + 3000 + 57300), 19: usual, 20: usual}


def test_switched_off_rules_leave_summaries_and_metrics(spark, scratch_dir):
    feed = clean_feed()
    feed["stop_times"][0]["departure_time"] = "07:00:00"
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", feed), f"{scratch_dir}/lake"
    total = lambda: validation_jobs.V.validation_summary(validation_jobs.switched_on(spark, folder, lake_dir=lake)).where("rule_code = 'ST-004'").count()
    score = lambda: pipeline_jobs.record_quality_metrics(spark, folder, lake).first().quality_score
    before = total(), score()
    validation_jobs.rule_config_update(spark, folder, "ST-004", False, lake_dir=lake)
    assert before[0] == 1 and total() == 0 and score() > before[1]
