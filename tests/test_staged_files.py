"""How many files jobs leave between their steps.  All feeds are made up for the tests."""

import glob

import pytest
from feedbuilder import clean_feed, write_feed

from feedspark.plans import pipeline_jobs
from feedspark.plans.analytics_jobs import current_feeds
from feedspark.sources.landed import LandedFeeds


@pytest.fixture()
def many_feeds(spark, scratch_dir):
    feed = clean_feed()
    feeds = {t: [row | {"operator": f"op_{n}", "src_line": line} for n in range(12) for line, row in enumerate(rows, 2)] for t, rows in feed.items()}
    return write_feed(spark, f"{scratch_dir}/feeds", feeds)


def files(path):
    return len(glob.glob(f"{path}/**/part-*", recursive=True))


def test_gold_inputs_are_not_staged_in_a_file_for_each_feed(spark, scratch_dir, many_feeds):
    staged = pipeline_jobs.stage_gold_inputs(current_feeds(spark, many_feeds), f"{scratch_dir}/stage", ["calendar_coverage"])
    assert staged.gold("calendar_coverage").count() == 12
    assert files(f"{scratch_dir}/stage/silver/calendar") < 12


def test_checked_lines_are_not_stored_in_a_file_for_each_feed(spark, scratch_dir, many_feeds):
    checked = pipeline_jobs.validate_and_store(spark, LandedFeeds(spark, many_feeds), scratch_dir, only={"CAL-003"})
    assert checked.codes("calendar") == ("CAL-003",) and checked.codes("stop_times") == ()
    assert checked.flags("calendar").count() == 12
    assert files(f"{scratch_dir}/checked/*/calendar") < 12


def test_each_feed_has_one_file_of_validated_lines(spark, scratch_dir, many_feeds):
    pipeline_jobs.validation_run(spark, many_feeds, scratch_dir)
    assert files(f"{scratch_dir}/validation/validated") == 12
