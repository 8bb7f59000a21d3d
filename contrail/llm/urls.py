"""URL filter: hand-kept rules, and path templates that learn from them.

The paths of each host form a tree of segments. Segments that vary (numbers, and
names that few pages share and no rule judges) become wildcards, so thousands of
pages fall under one template. Branches of one parent whose share of blocked pages can't be told
apart are merged and pool their evidence. A template is rejected if that share,
smoothed towards a small prior, reaches one half.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

BLOCK, ALLOW = "block", "allow"
#: A segment keeps its name if so many pages have it, or any that a rule judges.
LEAST_PAGES = 5
#: Deeper segments are one wildcard together.
DEPTH = 4
#: Blocked share assumed before any label is seen, and how many labels it weighs.
PRIOR, PRIOR_WEIGHT = 0.1, 4.0
#: Standard errors by which two branches must differ to stay apart.
APART = 1.96


class Rule(NamedTuple):
    verdict: str  # BLOCK or ALLOW
    host: str     # fits this host and its subdomains
    path: str     # fits paths that start with it

    @classmethod
    def parse(cls, verdict: str, address: str) -> Rule:
        """From an address such as ``example.org/news/``."""
        host, slash, path = address.partition("/")
        return cls(verdict, host, slash + path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url or one without ``://``; only A-Z are lower-cased."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (name, verdict), else null."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # a longer one replaces what was found
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """(page, host, path, rule, verdict, template) for each row of ``pages``.

    ``page`` is a struct of the input row. ``rule`` names the rule that fits best
    and gives the verdict; without one the page's template does, which learned
    from the pages of its host that rules judge. A template without labels is
    allowed. Repeated rows count as often as they occur. A null or malformed url
    has an empty host and path.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col("page")[url])
    rows = (pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"))
            .select("page", host.alias("host"), path.alias("path"))
            .withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shape", _shape(F.col("path"))))
    learned = templates(rows.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("fits").alias("labelled"), F.count_if(F.col("fits.verdict") == BLOCK).alias("blocked")))
    return rows.join(learned, ["host", "shape"], "left").select(
        "page", "host", "path", F.col("fits.name").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("purity") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "template")


def _shape(path: Column) -> Column:
    """The path's segments with every number as ``#``, those below DEPTH as one ``**``."""
    parts = F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/")
    return F.array_join(F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH), F.array(F.lit("**")))).otherwise(parts), "/")


def templates(shapes: DataFrame) -> DataFrame:
    """(host, shape, template, purity) from (host, shape, pages, labelled, blocked).

    Goes down the tree a level at a time; a template is the path from the root.
    """
    rows = shapes.withColumn("parts", F.split("shape", "/")).withColumn("template", F.lit("")).checkpoint()
    for level in range(DEPTH + 1):
        part = F.get("parts", F.lit(level))
        kept = (rows.where(part.isNotNull()).groupBy("host", "template", part.alias("part"))
                .agg(F.sum("pages").alias("n"), F.sum("labelled").alias("labelled")).where((F.col("n") >= LEAST_PAGES) | (F.col("labelled") > 0))
                .select("host", "template", "part", F.lit(True).alias("known")))
        rows = (rows.withColumn("part", part).join(kept, ["host", "template", "part"], "left")
                .withColumn("template", F.when(F.col("part").isNull(), F.col("template"))
                            .otherwise(F.concat("template", F.lit("/"), F.when(F.col("known"), F.col("part")).otherwise("*"))))
                .drop("part", "known"))
    rows = rows.checkpoint()
    leaves = (rows.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("labelled", "blocked")))
              .withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")).withColumn("share", F.try_divide("blocked", "labelled")))
    # branches of equal share never differ, so each parent has one row for each share, mostly 0 and 1
    pools = (leaves.where("labelled > 0").groupBy("host", "parent", "share").agg(*(F.sum(c).alias(c) for c in ("labelled", "blocked")))
             .groupBy("host", "parent").applyInPandas(_merged, "host string, parent string, share double, purity double"))
    purity = leaves.join(pools, ["host", "parent", "share"], "left").select("host", "template", F.coalesce("purity", F.lit(PRIOR)).alias("purity"))
    return rows.join(purity, ["host", "template"]).select("host", "shape", "template", "purity")


def _merged(branches: pd.DataFrame) -> pd.DataFrame:
    """Smoothed blocked share of labelled branches, pooled over neighbours that don't differ."""
    branches = branches.sort_values("share")
    pools: list[list[float]] = []
    member = []
    for labelled, blocked in zip(branches["labelled"], branches["blocked"]):
        if pools and _alike(pools[-1], (labelled, blocked)):
            pools[-1][0] += labelled
            pools[-1][1] += blocked
        else:
            pools.append([labelled, blocked])
        member.append(len(pools) - 1)
    purity = np.array([(b + PRIOR * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT) for n, b in pools])
    return branches.assign(purity=purity[member])[["host", "parent", "share", "purity"]]


def _alike(one: Sequence[float], other: Sequence[float]) -> bool:
    n, m = one[0], other[0]
    pooled = (one[1] + other[1]) / (n + m)
    error = (pooled * (1 - pooled) * (1 / n + 1 / m)) ** 0.5
    return abs(one[1] / n - other[1] / m) <= APART * error
