"""Allowing or blocking pages by their URL: given rules first, then what the labelled URLs say about similar ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A path segment that names one page or item rather than a section.
VARIABLE = r"^(?:[^/]*[0-9][^/]*|[^/]{25,})$"


def split_url(url):
    """(host, path) columns of a URL column; both are empty for null and without "://"."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host, path, rules: list[tuple[str, str]]):
    """The longest of the (rule, verdict) pairs that fits, as a struct, else null.

    A rule like ``example.org/en/`` fits the host and its subdomains where the path starts with its path.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit("/" + rule_path)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], reject_above: float = 0.8, prior_weight: float = 5.0,
               least_z: float = 2.0) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, template and purity.

    The rules decide where one fits, and label those URLs.  For the rest, each
    host gets a tree of path templates: segments that name single items become
    ``*``, and every leading part of a template is a branch.  A branch's purity is
    the blocked share of its labelled URLs, smoothed with the share of the whole
    table.  Branches whose share does not differ from their parent's by
    ``least_z`` standard errors merge into the parent.  A URL is blocked if the
    deepest branch left on its path has a purity above ``reject_above``; without
    any labelled URL on its host it is allowed (purity null).

    Repeated pages are judged each; a null or malformed URL has an empty host and path.
    """
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    parsed = parsed.withColumn("template", F.array_join(F.transform(
        F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s)), "/"))

    blocked = F.sum(F.when(F.col("match.verdict") == "block", 1).otherwise(0))
    templates = stored(parsed.groupBy("host", "template").agg(F.count("match").alias("labelled"), blocked.alias("blocked")), "url-templates")
    segments = F.split("template", "/")
    prefixes = templates.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments)))) \
        .withColumn("branch", F.array_join(F.slice(segments, 1, F.col("depth")), "/")) \
        .withColumn("parent", F.array_join(F.slice(segments, 1, F.greatest(F.col("depth") - 1, F.lit(0))), "/"))
    branches = prefixes.groupBy("host", "depth", "branch", "parent").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    branches = branches.filter("labelled > 0")
    parents = branches.select("host", (F.col("depth") + 1).alias("depth"), F.col("branch").alias("parent"),
                              (F.col("blocked") / F.col("labelled")).alias("parent_share"))
    whole = templates.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("share")).first()["share"] or 0.5
    share, above = F.col("blocked") / F.col("labelled"), F.col("parent_share")
    error = F.sqrt((above * (1 - above) + 1 / (4 * F.col("labelled"))) / F.col("labelled"))
    distinct = branches.join(parents, ["host", "depth", "parent"], "left").filter(above.isNull() | (F.abs(share - above) >= least_z * error))
    purity = (F.col("blocked") + prior_weight * whole) / (F.col("labelled") + prior_weight)
    distinct = distinct.select("host", "depth", "branch", purity.alias("purity"))
    judged = (prefixes.select("host", "template", "depth", "branch").join(distinct, ["host", "depth", "branch"])
              .groupBy("host", "template").agg(F.max_by("purity", "depth").alias("purity")))

    verdict = F.coalesce("match.verdict", F.when(F.col("purity") > reject_above, "block").otherwise("allow"))
    return parsed.join(judged, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")
