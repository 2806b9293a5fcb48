"""Block web addresses by rules, and by path templates learned from the addresses they judge.

Each host's paths form a tree of templates. Segments that vary (numbers, or many values
that occur a few times) become wildcards; sibling branches whose share of blocked
addresses doesn't differ more than chance allows are merged. A template is rejected when
the share of blocked addresses among its labelled ones passes a threshold, both as it is
and smoothed towards its host's (and that towards the whole table's). So what rules say
about some pages of a kind extends to the others, and a template without labelled pages is
never rejected for what else its host or the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.common import salted_left_join
from trendlens.session import materialize

DEPTH = 3            # path segments that a template tells apart; deeper ones share a wildcard
MIN_PAGES = 5        # a segment seen on fewer pages of its host is a wildcard
PRIOR = 10.0         # weight of the smoothing, in labelled addresses
REJECT = 0.7         # share of blocked addresses from which a template is rejected
SIMILAR = 1.96       # standard errors within which sibling branches count as alike
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rules = Sequence[tuple[str, bool]]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, rest, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], _UPPER, _LOWER), part[1]


def rule_for(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule (``host/path`` prefix) that fits the host or a parent domain; else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _templates(seen: DataFrame) -> DataFrame:
    """(host, shape, template, n, labelled, blocked) from counts per host and shape.

    Level by level, rare segments give way to a wildcard, and so do segments whose share
    of blocked addresses is like that of all their siblings. A segment that holds all labelled
    addresses keeps its name: there is nothing to compare it with.
    """
    level = seen.withColumn("template", F.lit(""))
    for k in range(DEPTH):
        part = F.coalesce(F.get("shape", F.lit(k)), F.lit(""))
        level = level.withColumn("part", part)
        total = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
        branch = level.groupBy("host", "template", "part").agg(*total)
        parent = branch.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")])
        share, whole = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all_labelled")
        error = F.sqrt(F.try_divide(whole * (1 - whole), F.col("labelled")))
        alike = F.coalesce(F.abs(share - whole) <= SIMILAR * error, F.lit(False)) & (F.col("labelled") < F.col("all_labelled"))
        named = (branch.join(parent, ["host", "template"])
                 .select("host", "template", "part", F.when((F.col("n") < MIN_PAGES) | alike, F.lit("*"))
                         .otherwise(F.col("part")).alias("to")))
        level = (level.join(named, ["host", "template", "part"])
                 .withColumn("template", F.concat_ws("/", "template", "to")).drop("part", "to"))
    return level


def rejected_templates(judged: DataFrame) -> DataFrame:
    """(host, shape, template, blocked_share) of the templates to reject.

    ``judged`` has host, shape and label (1 blocked, 0 allowed, null unknown). Addresses
    are counted per host and shape before any shuffle, so hot hosts stay small.
    """
    seen = materialize(judged.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")),
        "address-shapes")
    level = materialize(_templates(seen), "address-templates")
    base = F.lit(seen.agg(F.try_divide(F.sum("blocked"), F.sum("labelled"))).first()[0] or 0.0)
    hosts = (seen.groupBy("host").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
             .select("host", ((F.col("b") + PRIOR * base) / (F.col("l") + PRIOR)).alias("host_share")))
    pure = (level.groupBy("host", "template").agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
            .where((F.col("l") > 0) & (F.col("b") >= REJECT * F.col("l"))).join(hosts, "host")
            .withColumn("blocked_share", (F.col("b") + PRIOR * F.col("host_share")) / (F.col("l") + PRIOR))
            .where(F.col("blocked_share") >= REJECT).select("host", "template", "blocked_share"))
    return level.join(pure, ["host", "template"]).select("host", "shape", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict ('allow' or 'block'), template.

    ``rules`` pairs a ``host/path`` prefix with whether it blocks; it fits the host and its
    subdomains, and the longest that fits decides. Other pages follow their path template,
    which is given where it is rejected. Null addresses have an empty host and path and are
    allowed unless their template is rejected.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocks = [r for r, blocked in rules if blocked]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(F.slice(segments, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    judged = (judged.withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocks).cast("int")))
              .withColumn("shape", shape))
    out = salted_left_join(judged, rejected_templates(judged), ["host", "shape"])
    blocked = F.coalesce(F.col("label") == 1, F.col("template").isNotNull())
    return out.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
                      F.when(F.col("rule").isNull(), F.col("template")).alias("template"))
