"""Judging urls by rules and, where none fits, by templates of their paths.

For every host the paths seen form a tree of segments. Digits and segments that take many
rarely repeated values become wildcards, so thousands of article addresses share one template.
At every level, branches whose share of bad pages doesn't differ significantly from their
siblings' are merged and pool their labels. A template is rejected when its smoothed share of bad pages
among the labelled ones is high enough. Everything is counting and joining of DataFrames; after
the first count the tree has a row for each distinct path shape, not for each page.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credspark.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path: ``org/``, ``a.org/en/1``."""

    verdict: str
    prefix: str

    @property
    def host(self) -> str:
        return self.prefix.split("/", 1)[0]

    @property
    def path(self) -> str:
        return self.prefix[len(self.host):]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host (ASCII lower case) and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct ``(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r)):
        fits = (((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(urls: DataFrame, depth: int = 6, max_branches: int = 12,
                   min_repeats: int = 20, similar_z: float = 2.0, prior: float = 0.1,
                   weight: float = 5.0) -> DataFrame:
    """Templates of ``urls`` (``host, path, bad``; bad is 1, 0 or null without a label).

    Returns a row for each host and path shape: ``host, shape, template, labelled, bad_share``.
    The tree is walked from the host down. A segment is variable, ``*``, when its parent has more
    than ``max_branches`` values for it that repeat fewer than ``min_repeats`` times on average.
    Other branches merge, as ``+``, when their share of bad pages is within ``similar_z`` standard
    errors of all siblings'; so do those without labels. What follows merged branches is compared
    as one. ``bad_share`` is smoothed towards the host's share, and that towards ``prior``, as if
    by ``weight`` labelled pages.
    """
    tree = (urls.withColumn("shape", path_shape(F.col("path"), depth))
            .groupBy("host", "shape")
            .agg(F.count("*").alias("n"), F.count("bad").alias("labelled"),
                 F.coalesce(F.sum("bad"), F.lit(0)).alias("n_bad"))
            .withColumn("template", F.col("shape")))
    sums = [F.sum(name).alias(name) for name in ("n", "labelled", "n_bad")]
    for level in range(1, depth + 1):
        # Each level reads the tree three times, so it is kept; it has a row for each path shape.
        tree = cut_lineage(tree.withColumn("parent", F.slice("template", 1, level - 1))
                           .withColumn("child", F.get("template", F.lit(level - 1))))
        nodes = tree.where("child is not null").groupBy("host", "parent", "child").agg(*sums)
        all_of = nodes.groupBy("host", "parent").agg(
            F.count("*").alias("branches"), F.sum("n").alias("all_n"),
            (F.sum("n_bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("pooled"))
        variable = ((F.col("branches") > max_branches)
                    & (F.col("all_n") < F.col("branches") * min_repeats))
        known = F.greatest("labelled", F.lit(1))
        error = F.sqrt(F.col("pooled") * (1 - F.col("pooled")) / known)
        alike = (F.col("labelled") == 0) | (
            F.abs(F.col("n_bad") / known - F.col("pooled")) <= similar_z * error)
        names = nodes.join(all_of, ["host", "parent"]).select(
            "host", "parent", "child", F.when(variable, "*").when(
                alike & (F.col("branches") > 1), "+").otherwise(F.col("child")).alias("name"))
        tree = tree.join(names, ["host", "parent", "child"], "left").withColumn(
            "template", F.when(F.col("child").isNull(), F.col("template")).otherwise(
                F.concat("parent", F.array("name"),
                         F.slice("template", F.lit(level + 1), F.lit(depth)))))
        tree = tree.drop("parent", "child", "name")

    tree = cut_lineage(tree)
    judged = tree.groupBy("host", "template").agg(*sums)
    hosts = tree.groupBy("host").agg(
        ((F.sum("n_bad") + prior * weight) / (F.sum("labelled") + weight)).alias("host_share"))
    share = (F.col("n_bad") + F.col("host_share") * weight) / (F.col("labelled") + weight)
    return tree.select("host", "shape", "template").join(
        judged.join(hosts, "host").select("host", "template", "labelled", share.alias("bad_share")),
        ["host", "template"])


def path_shape(path: Column, depth: int) -> Column:
    """The segments of a path with every run of digits as ``#``. From the ``depth``-th on they
    count as one, so that all of them matter and none makes the tree deeper."""
    segments = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), lambda s: s != "")
    rest = F.array_join(F.slice(segments, F.lit(depth), F.greatest(F.size(segments), F.lit(1))), "/")
    return F.when(F.size(segments) <= depth, segments).otherwise(
        F.concat(F.slice(segments, 1, depth - 1), F.array(rest)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_bad_share: float = 0.8,
               depth: int = 6) -> DataFrame:
    """Allow or block every page's url.

    Returns ``page_id, host, path, rule, verdict, template, bad_share``. Urls that a rule
    decides are the labelled examples from which their host's templates learn; the others are
    blocked when their template's smoothed share of blocked examples exceeds ``max_bad_share``.
    Null urls and urls without ``://`` have an empty host and path and are judged as one host.
    Repeated pages give repeated rows; an empty table gives none.
    """
    host, path = host_and_path(F.col("url"))
    found = (pages.select("page_id", "url")
             .select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("_by", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("bad", (F.col("_by.verdict") == "block").cast("int"))
             .withColumn("shape", path_shape(F.col("path"), depth)))
    templates = path_templates(found.select("host", "path", "bad"), depth)
    method = F.when(F.col("bad_share") > max_bad_share, "block").otherwise("allow")
    return found.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("_by.rule").alias("rule"),
        F.coalesce("_by.verdict", method).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share")
