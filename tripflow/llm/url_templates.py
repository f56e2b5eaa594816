"""Accept or reject urls by rule lists and learned path templates.

Per host, a tree of path templates is grown one segment at a time.  A segment
value stays literal when it has enough labelled pages to speak for itself, or
when few already show that its pages differ from its branch's; all others become
the wildcard ``*``.  Literal siblings with few labelled pages and a like share of
wanted ones are merged: ``blog#12`` is ``blog`` and eleven others.  A template is
rejected when the share of its labelled pages that are wanted, smoothed towards
its host's and the corpus's, is low.

Every step is an aggregation or join over distinct paths, so a host with a third
of all urls is counted in parts like any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.components import saved
from tripflow.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null where none fits.

    ``rules`` maps texts such as ``example.com/docs/`` to verdicts.  A rule fits
    its host and all subdomains, on paths that start with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def _grown(paths: DataFrame, depth: int, enough: int, least_urls: int, distinct_at: float) -> DataFrame:
    """``paths`` with one more template segment."""
    branch = ["host", "template"]
    segment = F.try_element_at("segments", F.lit(depth + 1))
    deeper = paths.withColumn("segment", segment)
    children = deeper.where("segment IS NOT NULL").groupBy(*branch, "segment").agg(
        *(F.sum(c).alias(c) for c in ("urls", "labelled", "wanted"))
    )
    frequent = F.col("urls") >= least_urls
    totals = children.groupBy(*branch).agg(
        ((F.sum("wanted") + 1) / (F.sum("labelled") + 2)).alias("share"), F.count_if(frequent).alias("siblings")
    )
    # Bernstein's bound on chance deviations, wider the more siblings could deviate.
    doubt = distinct_at**2 / 2 + F.log(F.greatest("siblings", F.lit(1)))
    spread = F.col("labelled") * F.col("share") * (1 - F.col("share"))
    apart = F.abs(F.col("wanted") - F.col("labelled") * F.col("share")) > F.sqrt(2 * doubt * spread) + doubt / 3
    known = F.col("labelled") >= enough
    tenth = F.floor(10 * (F.col("wanted") + 1) / (F.col("labelled") + 2))
    # No path holds a "#", so these names never meet a segment's.
    literal = children.where(frequent & (F.col("labelled") > 0)).join(totals, branch).where(known | apart).select(
        *branch, "segment", F.when(known, F.col("segment")).otherwise(F.concat(F.lit("#"), tenth)).alias("class")
    )
    classes = literal.groupBy(*branch, "class").agg(F.min("segment").alias("first"), F.count(F.lit(1)).alias("members"))
    name = F.when(F.col("members") == 1, F.col("first")).otherwise(F.concat("first", F.lit("#"), "members"))
    named = literal.join(classes, [*branch, "class"]).select(*branch, "segment", name.alias("name"))
    return deeper.join(named, [*branch, "segment"], "left").select(
        "host", "path", "segments", "urls", "labelled", "wanted",
        F.when(F.col("segment").isNull(), F.col("template"))
        .otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))).alias("template"),
    )


def _undecided(paths: DataFrame, depth: int) -> DataFrame:
    """The branches whose longer paths hold both wanted and unwanted pages, which more segments may tell apart."""
    longer = paths.where(F.size("segments") > depth).groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("wanted").alias("wanted"), (F.min("path") < F.max("path")).alias("several")
    )
    return longer.where("several AND wanted > 0 AND wanted < labelled").select("host", "template")


def path_templates(
    pages: DataFrame, depth: int = 8, enough: int = 100, least_urls: int = 3, distinct_at: float = 2.0
) -> DataFrame:
    """``host``, ``path``, ``template`` and ``purity`` for every distinct host and path.

    ``pages`` has ``host``, ``path`` and ``wanted`` (boolean, null where unlabelled).
    Beyond ``depth`` segments only branches with both wanted and unwanted pages go
    on; what follows in others is covered by a final ``**``.  ``enough`` labelled
    pages make a segment a branch of its own; with fewer, its wanted pages must
    be about ``distinct_at`` standard errors off its branch's share.
    """
    paths = pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count("wanted").alias("labelled"),
        F.count_if("wanted").alias("wanted"),
    ).select(
        "host", "path", F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"),
        "urls", "labelled", "wanted", F.lit("").alias("template"),
    )
    paths = saved(paths, "url-paths")
    deepest = paths.agg(F.coalesce(F.max(F.size("segments")), F.lit(0))).first()[0]
    ended = scratch_path(pages.sparkSession, "url-paths")
    for level in range(deepest):
        if level >= depth:
            going = saved(_undecided(paths, level), "url-branches")
            rest = F.when(F.size("segments") > level, "/**").otherwise("")
            settled = paths.join(going, ["host", "template"], "left_anti")
            settled.withColumn("template", F.concat("template", rest)).write.mode("append").parquet(ended)
            paths = paths.join(going, ["host", "template"], "left_semi")
            if going.isEmpty():
                break
        paths = saved(_grown(paths, level, enough, least_urls, distinct_at), "url-paths")
    if deepest > depth:
        paths = paths.unionByName(pages.sparkSession.read.schema(paths.schema).parquet(ended))

    def rates(columns):
        return paths.groupBy(*columns).agg(F.sum("labelled").alias("n"), F.sum("wanted").alias("k"))

    everywhere = rates([]).first()
    base = ((everywhere.k or 0) + 1) / ((everywhere.n or 0) + 1)
    hosts = rates(["host"]).select("host", ((F.col("k") + 10 * F.lit(min(base, 1.0))) / (F.col("n") + 10)).alias("host_rate"))
    purity = rates(["host", "template"]).join(hosts, "host").select(
        "host", "template", ((F.col("k") + 5 * F.col("host_rate")) / (F.col("n") + 5)).alias("purity")
    )
    return paths.select("host", "path", "template").join(purity, ["host", "template"])


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str], least_purity: float = 0.5, **tree
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    ``labels`` has ``page_id`` and the boolean ``wanted``.  A fitting rule decides;
    other urls are blocked when their template's purity is below ``least_purity``.
    Null urls and urls without ``://`` have an empty host and path and are judged
    as that template.  Repeated pages are each returned; unlabelled templates get
    their host's purity; an empty table gives no rows.
    """
    known = labels.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.bool_and("wanted").alias("wanted"))
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = saved(split.join(known, "page_id", "left"), "page-urls")
    templates = path_templates(split, **tree)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return split.join(templates, ["host", "path"]).withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "template", "purity",
    )
