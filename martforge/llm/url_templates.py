"""Allow or block URLs by rules, and elsewhere by templates of their paths.

The paths of a host form a tree of segments. Segments with digits, and those of branches with
many rare children, become wildcards, so paths fall into a few templates. Branches of a host
whose share of blocked URLs does not differ significantly from that of their siblings are
merged with them. A template is rejected if the smoothed share of blocked URLs among its
labelled ones is a half or more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children from which a branch's rare segments are wildcards, and the share below which they are rare.
MANY_CHILDREN, RARE = 20, 0.02
#: Labelled URLs that the rate of the level above weighs as much as.
SMOOTHING = 5.0
#: Standard errors from which a branch differs from its siblings.
SIGNIFICANT = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and the start of a path, joined; it
    fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_wildcards(paths: DataFrame) -> DataFrame:
    """Template of each distinct path: (path_key, host, template, labelled, blocked)."""
    parts = paths.select("path_key", "host", "segments", "urls", F.posexplode("segments").alias("depth", "segment"))
    parts = parts.withColumn("branch", F.xxhash64("host", F.slice("segments", F.lit(1), F.col("depth"))))
    children = parts.groupBy("branch", "segment").agg(F.sum("urls").alias("urls"))
    branches = children.groupBy("branch").agg(F.count("*").alias("children"), F.sum("urls").alias("all_urls"))
    rare = (children.join(branches, "branch").where((F.col("children") >= MANY_CHILDREN) & (F.col("urls") < RARE * F.col("all_urls")))
            .select("branch", "segment", F.lit("*").alias("wildcard")))
    named = (parts.select("path_key", "depth", "segment", "branch").join(rare, ["branch", "segment"], "left")
             .groupBy("path_key").agg(F.sort_array(F.collect_list(F.struct("depth", F.coalesce("wildcard", "segment").alias("name")))).alias("names")))
    return (paths.join(named, "path_key", "left")
            .select("path_key", "host", "labelled", "blocked", F.coalesce(F.col("names.name"), F.array().cast("array<string>")).alias("template")))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every URL: page_id, host, path, rule (the longest that fits, else null) and verdict.

    Needs page_id and url; other columns are ignored. ``rules`` maps hosts with the start of a
    path to ``allow`` or ``block``. The URLs that rules cover are the labelled ones from which
    the templates learn; the others get the verdict of their template, which is ``allow`` if
    nothing is labelled. Null and malformed URLs have an empty host and path and share one
    template. Equal rows stay apart, and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    ruled = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    shaped = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = (ruled.withColumn("by_rule", verdict).withColumn("segments", shaped)
              .withColumn("path_key", F.xxhash64("host", "segments")))
    paths = judged.groupBy("path_key", "host", "segments").agg(
        F.count("*").alias("urls"), F.count("by_rule").alias("labelled"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    templates = _with_wildcards(paths)

    def counts(*keys: str, name: str) -> DataFrame:
        return templates.groupBy(*keys).agg(F.sum("labelled").alias(f"{name}_labelled"), F.sum("blocked").alias(f"{name}_blocked"))

    def smoothed(name: str, prior: Column) -> Column:
        return (F.col(f"{name}_blocked") + SMOOTHING * prior) / (F.col(f"{name}_labelled") + SMOOTHING)

    own = (counts("host", "template", name="own")
           .withColumn("parent", F.slice("template", F.lit(1), F.greatest(F.size("template") - 1, F.lit(0)))))
    siblings = own.groupBy("host", "parent").agg(F.sum("own_labelled").alias("near_labelled"), F.sum("own_blocked").alias("near_blocked"))
    everywhere = counts("template", name="any")
    total = F.broadcast(templates.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("usual")))
    # What the template has on all hosts is the prior of a branch; a branch like its siblings shares their counts.
    near = smoothed("near", F.col("prior"))
    error = F.sqrt(near * (1 - near) / F.greatest("own_labelled", F.lit(1)))
    differs = (F.col("own_labelled") > 0) & (F.abs(F.col("own_blocked") / F.greatest("own_labelled", F.lit(1)) - near) > SIGNIFICANT * error)
    purity = (own.join(siblings, ["host", "parent"]).join(everywhere, "template").crossJoin(total)
              .withColumn("prior", smoothed("any", F.col("usual")))
              .select("host", "template", F.when(differs | (F.col("near_labelled") == 0), smoothed("own", F.col("prior")))
                      .otherwise(near).alias("blocked_share")))
    by_path = templates.join(purity, ["host", "template"]).select("path_key", "blocked_share")
    return (judged.join(by_path, "path_key", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")).alias("verdict")))
