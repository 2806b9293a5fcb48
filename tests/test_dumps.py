"""Raw dump files round-trip: writing the stored lines as files and reading them back."""

import gzip
import os
from collections import defaultdict

import pyarrow.parquet as pq

from trendlens.operators import pageviews as pv
from trendlens.sources.dumps import read_dump_lines


def test_gzip_dumps_round_trip(spark, sf_dir, scratch):
    table = pq.read_table(os.path.join(sf_dir, "hourly_lines.parquet")).to_pylist()
    by_file = defaultdict(list)
    for r in table:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    for name, rows in by_file.items():
        # Lines go back in their recorded order; a line never holds a newline.
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="\n") as fh:
            for _, line in sorted(rows):
                fh.write(line + "\n")
    got = defaultdict(list)
    for r in read_dump_lines(spark, folder).collect():
        got[r.file_name].append((r.line_no, r.line))
    assert set(got) == set(by_file)
    for name, rows in by_file.items():
        want = [line for _, line in sorted(rows)]
        assert [line for _, line in sorted(got[name])] == want
        assert sorted(n for n, _ in got[name]) == list(range(1, len(want) + 1))
    parsed = pv.parse_hourly_lines(read_dump_lines(spark, folder))
    assert parsed.where("file_name = 'notes.gz'").count() == 0
    assert parsed.count() == sum(len(v) for k, v in by_file.items()
                                 if k.startswith("pageviews-2024030") or k.startswith("pageviews-2024031"))


def test_line_numbers_across_splits_of_one_plain_file(spark, scratch):
    folder = os.path.join(scratch, "plain")
    os.makedirs(folder)
    lines = [f"en Title_{i} {i} desktop" for i in range(20000)]
    with open(os.path.join(folder, "pageviews-20240304-user"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_dump_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 1
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(i + 1, line) for i, line in enumerate(lines)]
