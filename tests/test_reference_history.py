"""The history of reference data on made-up feed versions, landed in different orders."""

import datetime as dt

from feedbuilder import DAY, clean_feed, write_feed

from feedspark.plans import history_jobs

WEEKS = [DAY + dt.timedelta(days=7 * i) for i in range(4)]


def version(n):
    """Version 1 renames a stop and gives a route a colour, version 2 lacks the third stop."""
    feed = clean_feed()
    if n == 1:
        feed["stops"][0] |= {"stop_name": "Renamed Street", "stop_lat": "53.31"}
    if n == 2:
        del feed["stops"][2]
    return feed


def history(spark, folder, lake):
    return {tuple(r)[:4]: (r.valid_to, r.versions, r.changed_columns) for r in history_jobs.reference_data_history(spark, folder, lake).collect()}


def test_periods_do_not_depend_on_the_order_of_landing(spark, scratch_dir):
    at_once, one_by_one = f"{scratch_dir}/at-once", f"{scratch_dir}/one-by-one"
    write_feed(spark, one_by_one, clean_feed(), operator="op_b")
    for n in (3, 0, 2, 1):
        write_feed(spark, one_by_one, version(n), day=WEEKS[n])
        found = history(spark, one_by_one, f"{scratch_dir}/lake")
    write_feed(spark, at_once, clean_feed(), operator="op_b")
    for n in range(4):
        write_feed(spark, at_once, version(n), day=WEEKS[n])
    assert found == history(spark, at_once, f"{scratch_dir}/lake") == history(spark, at_once, f"{scratch_dir}/lake")
    stops = {k[2:]: v for k, v in found.items() if k[:2] == ("stops", "op_a")}
    assert stops == {
        ("S1", WEEKS[0]): (WEEKS[1], 1, []), ("S1", WEEKS[1]): (WEEKS[2], 1, ["stop_lat", "stop_name"]), ("S1", WEEKS[2]): (None, 2, ["stop_lat", "stop_name"]),
        ("S2", WEEKS[0]): (None, 4, []), ("S3", WEEKS[0]): (WEEKS[2], 2, []), ("S3", WEEKS[3]): (None, 1, [])}
    assert found["agency", "op_b", "AG1", DAY] == (None, 1, []) and found["routes", "op_a", "R1", DAY] == (None, 4, [])
