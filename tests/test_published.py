"""Feeds read from the text of their published files."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from feedspark.plans import pipeline_jobs
from feedspark.sources import published

DAY, TIME = dt.date(2026, 10, 1), dt.datetime(2026, 10, 1, 6)
SCHEMA = "operator string, ingestion_date date, ingestion_timestamp timestamp, file_name string, file_size long, content string"

# Rows made up for the test: quotes, line breaks and commas inside fields, blank-looking and odd texts.
ROWS = [["stop_id", "stop_name", "platform", "stop_desc"], ["1", 'The "Old" Mill, east', "a", ""], ["2", "two\nlines\n\nand a blank one", " padded ", "x"],
        ["3", "NA", "null", "back\\slash"], ["4", "crlf\r\ninside", '"', '""'], ["", "", "", ""], ["5", "Žluť", "", "last"]]


def text_of(rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows(rows)
    return out.getvalue()


def file_row(operator, name, content, size=None):
    return operator, DAY, TIME, name, len(content.encode()) if size is None else size, content


def expected(rows):
    return {(i, tuple(sorted(zip(rows[0], r, strict=True)))) for i, r in enumerate(rows[1:], 2)}


def test_styles_of_writing_give_the_same_records(spark, scratch_dir):
    turned = [r[::-1] for r in ROWS]
    contents = {
        "plain": text_of(ROWS), "crlf": text_of(ROWS, "\r\n"), "quoted": text_of(ROWS, quoting=csv.QUOTE_ALL), "mark": "﻿" + text_of(ROWS, "\r\n", csv.QUOTE_ALL),
        "turned": text_of(turned), "open_end": text_of(ROWS)[:-1], "blank_lines": text_of(ROWS, "\r\n").replace("\r\n3,", "\r\n\r\n\r\n3,") + "\r\n",
        "short": text_of(ROWS).replace("\n,,,\n", "\n,\n"),
    }
    files = [file_row(o, "stops.txt", c) for o, c in contents.items()]
    files += [files[0], file_row("cut", "stops.txt", text_of(ROWS), 10_000), file_row("plain", "feed_info.txt", "a\n1\n"), file_row("plain", "agency.txt", "agency_id,agency_name\n")]
    source, lake = f"{scratch_dir}/in", f"{scratch_dir}/lake"
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{source}/feed_files.parquet")
    for _ in range(2):  # landing again replaces the same partitions
        rows = pipeline_jobs.published_feed_landing(spark, source, lake).collect()
    assert {r.operator for r in rows} == set(contents) and len(rows) == len(contents) * (len(ROWS) - 1)
    for operator in contents:
        assert {(r.src_line, tuple(sorted(r.record.items()))) for r in rows if r.operator == operator} == expected(ROWS), operator
    bronze = spark.read.parquet(f"{lake}/bronze/stops").where("operator = 'turned' and src_line = 2").first()
    assert (bronze.stop_id, bronze.stop_name, bronze.stop_code, bronze.other_fields) == ("1", 'The "Old" Mill, east', None, {"platform": "a"})
    states = {(r.operator, r.table_name): (r.state, r.records) for r in spark.read.parquet(f"{lake}/published_manifest").collect()}
    assert states["cut", "stops"] == ("cut off", 0) and states["plain", "agency"] == ("landed", 0) and states["short", "stops"] == ("landed", 6)


def test_long_records_and_repeated_names(spark):
    long = "x, \n" * 200_000
    files = spark.createDataFrame([file_row("a", "stops.txt", text_of([["stop_id", "stop_id", "n"], ["1", "2", long]]))], SCHEMA)
    (row,) = published.records(published.published_files(files)).collect()
    assert row.record == {"stop_id": "1", "n": long}


def test_equals_the_csv_module_on_given_files(spark, sf_mid):
    files = spark.read.parquet(f"{sf_mid}/feed_files.parquet")
    found = published.records(published.published_files(files).where("whole"))
    got = {(r.table_name, r.operator, r.ingestion_date, r.src_line, r.h) for r in
           found.select("*", F.xxhash64(F.to_json(F.array_sort(F.map_entries("record")))).alias("h")).collect()}
    want = []
    for r in files.dropDuplicates(["operator", "ingestion_date", "file_name"]).collect():
        if r.file_name[:-4] in published.TABLES and len(r.content.encode()) == r.file_size:
            header, *lines = [x for x in csv.reader(io.StringIO(r.content.removeprefix("﻿"), newline="")) if x]
            want += [(r.file_name[:-4], r.operator, r.ingestion_date, i, dict(zip(header, x + [""] * (len(header) - len(x)), strict=True))) for i, x in enumerate(lines, 2)]
    wanted = spark.createDataFrame(want, "t string, o string, d date, i long, record map<string,string>")
    assert got == {tuple(r) for r in wanted.select("t", "o", "d", "i", F.xxhash64(F.to_json(F.array_sort(F.map_entries("record"))))).collect()} and got
