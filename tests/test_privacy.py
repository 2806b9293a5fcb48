"""Daily-dump parsing and the k-anonymous release."""

import pytest

from trendlens.operators import privacy as pr
from trendlens.plans import privacy as plan
from tests.oracle import assert_same

CASES = [
    (plan.parse_daily_dump, plan.PARSE_DAILY_DUMP_SQL),
    (plan.malformed_daily_lines, plan.MALFORMED_DAILY_LINES_SQL),
    (plan.english_family_lines, plan.ENGLISH_FAMILY_LINES_SQL),
    (plan.generalize_views, plan.GENERALIZE_VIEWS_SQL),
    (plan.class_sizes, plan.CLASS_SIZES_SQL),
    (plan.released_class_sizes, plan.RELEASED_CLASS_SIZES_SQL),
    (plan.anonymize_daily_dump, plan.ANONYMIZE_DAILY_DUMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, tables_dir), sql, tables_dir) > 0


def _lines(spark, rows):
    return spark.createDataFrame([(f, i, l) for i, (f, l) in enumerate(rows)],
                                 "file_name string, line_no bigint, line string")


def test_small_release_by_hand(spark):
    day = "pageviews-20240101-user"
    rows = ([(day, "en.wikipedia Main_Page 1 desktop 9 A9")] * 5
            + [(day, "en.wikibooks Algebra 2 mobile-web 1 B1")] * 3
            + [(day, "en.wikiquote Plato 3 mobile-app 1 C1")] * 2
            + [(day, "en.wikivoyage Oslo 4 desktop 1 D1")]
            + [(day, "en.wikipedia Short 5")]
            + [("pageviews-20241301-user", "en.wikipedia Main_Page 1 desktop 9 A9")])
    views = pr.generalize_views(_lines(spark, rows))
    released = sorted(tuple(r) for r in pr.k_anonymize(views, k=5).collect())
    assert released == sorted([("wikipedia", "Main", "desktop", "2024-01-01")] * 5
                              + [("other", "general", "mobile", "2024-01-01")] * 5)
    kept = pr.k_anonymize(views, k=5, suppress=False).count()
    assert kept == 11


def test_every_released_class_has_k_rows(spark, sf_dir):
    views = pr.generalize_views(plan._daily(spark, sf_dir))
    released = pr.k_anonymize(views, k=5)
    small = released.groupBy(*pr.QUASI_IDS).count().where("count < 5").count()
    assert small == 0


def test_expansion_spreads_large_classes(spark):
    counts = spark.createDataFrame([("a", 25), ("b", 3)], "k string, rows bigint")
    out = pr.expand_counts(counts, chunk=4)
    assert sorted(r.k for r in out.collect()) == ["a"] * 25 + ["b"] * 3
