"""URL filters from a tree of path templates.

Each host has a tree of its paths, grown one segment at a time.  Segments that hold
too few of a branch's pages, such as article numbers, become one wildcard.
Branches beside each other whose labelled pages do not differ significantly are
merged, so their evidence adds up.  A template is rejected when too few of its
labelled pages are good; its share of good pages is smoothed towards that of its
host, and the host's towards that of all pages.  Given rules come first.

Statistics of a branch are partial aggregations, so a host with a third of all
pages is no burden; joining them back to the pages of such a host is left to
Spark's handling of skewed joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.batches import read_documents, stored

MIN_PAGES = 20        # a branch of fewer pages is not divided
MIN_SHARE = 0.01      # a segment of a smaller share of its branch is part of the wildcard
LEAST_PURITY = 0.5
PRIOR_LABELS = 10.0   # so many labels count as much as what is known of the host
DIFFERENT = 3.84      # chi-squared at 5 %, one degree of freedom

# Hosts with the beginning of their paths; subdomains are included.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Goes through a branch's segments by rising share of good pages and starts a new group at each
# segment that differs significantly from the group so far.
_GROUPS = f"""
aggregate(segments,
  named_struct('n', 0D, 'good', 0D, 'group', 0, 'found', CAST(array() AS array<struct<segment:string,group:int>>)),
  (a, x) -> IF(power(a.good * x.n - x.good * a.n, 2) * (a.n + x.n)
               > {DIFFERENT} * (a.good + x.good) * (a.n + x.n - a.good - x.good) * a.n * x.n,
    named_struct('n', x.n, 'good', x.good, 'group', a.group + 1, 'found',
                 array_append(a.found, named_struct('segment', x.segment, 'group', a.group + 1))),
    named_struct('n', a.n + x.n, 'good', a.good + x.good, 'group', a.group, 'found',
                 array_append(a.found, named_struct('segment', x.segment, 'group', a.group)))),
  a -> a.found)"""
# Each segment's branch is named by all segments of its group; an empty segment stands for the wildcard.
_NEXT = """
map_from_entries(transform(found, e -> struct(e.segment, concat(template, '/', array_join(array_sort(transform(
  filter(found, x -> x.group = e.group),
  x -> IF(x.segment = '', '*', replace(replace(x.segment, '*', '%2A'), '|', '%7C')))), '|')))))"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it, and the beginning of the path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _branches(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """For each template with enough pages that go on: the next template by segment."""
    def sums(*keys):
        return pages.groupBy("template", *keys).agg(
            F.count(F.lit(1)).alias("pages"), F.sum("n").alias("n"), F.sum("good").alias("good"))

    whole = sums().where(F.col("pages") >= min_pages)
    often = sums(F.col("rest")[0].alias("segment")).where(F.col("pages") >= min_pages)
    own = (often.join(whole.select("template", F.col("pages").alias("of")), "template")
           .where(F.col("pages") >= min_share * F.col("of"))  # at most 1 / min_share segments of a template
           .groupBy("template").agg(F.collect_list(F.struct("segment", "n", "good")).alias("own"),
                                    F.sum("pages").alias("p"), F.sum("n").alias("m"), F.sum("good").alias("g")))
    rest = F.array(F.struct(F.lit("").alias("segment"), (F.col("n") - F.coalesce("m", F.lit(0.0))).alias("n"),
                            (F.col("good") - F.coalesce("g", F.lit(0.0))).alias("good")))
    segments = (F.when(F.col("own").isNull(), rest).when(F.col("pages") > F.col("p"), F.concat("own", rest))
                .otherwise(F.col("own")))
    by_share = F.array_sort(F.transform(segments, lambda s: F.struct(
        ((s["good"] + 1) / (s["n"] + 2)).alias("share"), s["segment"].alias("segment"), s["n"].alias("n"), s["good"].alias("good"))))
    return (whole.join(own, "template", "left").select("template", by_share.alias("segments"))
            .select("template", F.expr(_GROUPS).alias("found")).select("template", F.expr(_NEXT).alias("next")))


def path_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Give every row its ``template``.

    Needs ``host``, ``path``, ``n`` (labels) and ``good`` (good ones among them).  Takes one pass for
    each segment of the deepest branch with enough pages; pages of settled templates drop out.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    now = stored(pages.select("*", F.col("host").alias("template"), segments.alias("rest")), "url-templates")
    settled = []
    while True:
        settled.append(now.where(F.size("rest") == 0).drop("rest"))
        going_on = now.where(F.size("rest") > 0)
        if going_on.isEmpty():
            return reduce(DataFrame.union, settled)
        branch = F.coalesce(F.try_element_at("next", F.col("rest")[0]), F.try_element_at("next", F.lit("")))
        left = F.when(F.col("next").isNull(), F.array().cast("array<string>")).otherwise(F.slice("rest", 2, F.size("rest")))
        # Written first, so the join is of two tables, and Spark can split the pages of a large template.
        branches = stored(_branches(going_on, min_pages, min_share), "url-branches")
        now = stored(going_on.join(branches, "template", "left").select(
            *pages.columns, F.coalesce(branch, "template").alias("template"), left.alias("rest")), "url-templates")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Mapping[str, str], id_column: str = "page_id",
               url_column: str = "url", least_purity: float = LEAST_PURITY) -> DataFrame:
    """Allow or block every page by its URL.

    ``labels`` holds ``id_column`` and ``good`` (true or false; NULL is no label).  Returns one row per
    input row: the identifier, ``host``, ``path``, the ``rule`` that decided (NULL: none), ``verdict``,
    ``template`` and ``purity``, its smoothed share of good labels.  Without any labels nothing but the
    rules blocks.  Missing URLs, and those without ``://``, share one template; repeated rows are judged
    alike; empty tables give an empty result.
    """
    host, path = split_url(F.col("_url"))
    known = (labels.where("good IS NOT NULL").groupBy(F.col(id_column).alias("_id"))
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("good").cast("double")).alias("good")))
    rows = pages.select(F.col(id_column).alias("_id"), F.col(url_column).alias("_url")).select(
        "_id", host.alias("host"), path.alias("path"))
    placed = path_templates(rows.join(known, "_id", "left").fillna(0.0, ["n", "good"]))
    sums = stored(placed.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "url-labels")
    n, good = sums.agg(F.sum("n"), F.sum("good")).first()
    overall = good / n if n else 1.0

    def smoothed(towards: Column) -> Column:
        return (F.sum("good") + PRIOR_LABELS * towards) / (F.sum("n") + PRIOR_LABELS)

    hosts = sums.groupBy("host").agg(smoothed(F.lit(overall)).alias("of_host"))
    purity = stored(sums.join(hosts, "host").groupBy("template").agg(smoothed(F.first("of_host")).alias("purity")), "url-purity")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_template = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return placed.join(purity, "template").withColumn("rule", rule).select(
        F.col("_id").alias(id_column), "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"),
        "template", "purity")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all pages; a page counts as good when the document whose number ends its path is good and not toxic."""
    pages = read_documents(spark, source_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(split_url(F.col("url"))[1], r"/([0-9]+)(?:\.[a-z]+)?/?$", 1).try_cast("long")
    labels = read_documents(spark, source_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    labelled = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "good")
    return judge_urls(pages, labelled, RULES)
