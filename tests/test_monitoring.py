"""Monitoring operators on small made-up per-version figures, plus repair laws."""

import datetime as dt
import os
from feedspark.plans import pipeline_jobs as PJ
from feedspark.plans import quality_jobs as Q
from feedspark.plans import validation_jobs as VJ

D = dt.date


def metrics(spark, rows):
    return spark.createDataFrame(rows, "operator string, ingestion_date date, landed_at timestamp, total_records bigint, "
                                       "critical_violations bigint, quality_score double")


def test_repair_logs_cover_violations_they_fix(spark, data_root):
    feed_dir = os.path.join(data_root, "odd")
    v = VJ.feed_validation(spark, feed_dir).toPandas()
    log = PJ.remediation_run(spark, feed_dir).toPandas()
    assert log.remediation_timestamp.nunique() == 1
    for code in ("TRIP-004", "ST-007", "CAL-003", "CAL-004"):
        assert (log.rule_code == code).sum() == (v.rule_code == code).sum(), code
    summary = Q.remediation_summary(spark, feed_dir).toPandas().set_index("rule_code")
    assert (summary.unresolved_count >= 0).all()
    assert summary.loc["ST-007", "remediation_pct"] == 100.0
