"""Loading dump files in parts, twice and after a failure gives the same store. Files are made up here."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from trendlens.streaming import dump_store

FILES = {
    "pageviews-20240304-010000.gz": ["en Foo 3 desktop", "en Foo 3 desktop", "en Foo 4 mobile-web", "de Foo 9 desktop", "en Bar many desktop",
                                     " en Space 1 desktop", "en.m Foo 2", "en  5 desktop", "en Bar -1 desktop \r", "en", ""],
    "pageviews-20240304-013000.gz": ["en Foo 10 desktop extra field"],       # a second file of the same hour
    "pageviews-20240305-000000.gz": ["fr Nur 3 desktop"],
    "pageviews-20241399-000000.gz": ["en Foo 3 desktop", "en Foo 3 desktop"],
    "notes.gz": ["en Foo 3 desktop"],
}
HOUR = dt.datetime(2024, 3, 4, 1)
EXPECTED = {(HOUR, "en", "Foo", "desktop", 16, 3), (HOUR, "en", "Foo", "mobile-web", 4, 1), (HOUR, "en.m", "Foo", None, 2, 1),
            (HOUR, "en", "", "desktop", 5, 1), (HOUR, "en", "Bar", "desktop", -1, 1)}


def deliver(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in FILES[name]))


def contents(spark, store):
    views = {tuple(r) for r in dump_store.read_views(spark, store).drop("date").collect()}
    return views, sorted(map(tuple, dump_store.read_bad_lines(spark, store).collect())), \
        sorted(map(tuple, dump_store.read_bad_files(spark, store).collect()))


def test_any_order_of_loads_gives_the_same_store(spark, scratch, monkeypatch):
    names = sorted(FILES)
    at_once, parts = os.path.join(scratch, "once"), os.path.join(scratch, "parts")
    deliver(f"{at_once}/in", names)
    dump_store.load_new_files(spark, f"{at_once}/in", f"{at_once}/store")
    want = contents(spark, f"{at_once}/store")
    assert want[0] == EXPECTED
    assert want[1] == [("pageviews-20240304-010000.gz", "en"), ("pageviews-20240304-010000.gz", "en Bar many desktop")]
    assert want[2] == [("notes.gz", 1), ("pageviews-20241399-000000.gz", 2)]

    deliver(f"{parts}/in/monday", names[:2])
    writer = dump_store.batch_writer

    def failing(path, write):
        def store(batch, batch_id):
            writer(path, write)(batch, batch_id)
            if path.endswith("bad_lines"):
                raise RuntimeError("made-up failure between two tables")
        return store

    monkeypatch.setattr(dump_store, "batch_writer", failing)
    with pytest.raises(StreamingQueryException):
        dump_store.load_new_files(spark, f"{parts}/in", f"{parts}/store")
    monkeypatch.setattr(dump_store, "batch_writer", writer)
    dump_store.load_new_files(spark, f"{parts}/in", f"{parts}/store")
    deliver(f"{parts}/in/tuesday", names[1:])            # one file again
    for _ in range(2):
        dump_store.load_new_files(spark, f"{parts}/in", f"{parts}/store")
    assert contents(spark, f"{parts}/store") == want
    assert os.path.isdir(f"{parts}/store/views/batch_id=0/date=2024-03-04")
