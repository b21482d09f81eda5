"""Judge URLs by pattern rules that are looked up by their rarest literal token.

A rule's pattern only runs on URLs that hold the rule's index token, so the
number of rules hardly matters. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates the tokens of a host and path.
BREAKS = r"[./_\-:~%+,;=@]+"
#: Pages that are seldom prose, wherever they are: forms, scripts and binary files. Name, pattern, literal tokens, verdict.
PAGE_RULES = [
    ("login page", r"/login(/|$)", ["login"], "block"),
    ("sign-up page", r"/signup(/|$)", ["signup"], "block"),
    ("shopping cart", r"/cart(/|$)", ["cart"], "block"),
    ("server script", r"/cgi-bin/", ["cgi", "bin"], "block"),
    ("archive", r"\.(zip)$", ["zip"], "block"),
    ("program", r"\.(exe)$", ["exe"], "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    rest = F.coalesce(rest, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_rules(rules: Iterable[tuple[str, str, str]]) -> list[tuple[str, str, list[str], str]]:
    """Rules from ``host, start of path, verdict``; each fits the host and its subdomains."""
    out = []
    for host, path, verdict in rules:
        # The last part of the path may go on in the URL, so it is no whole token.
        whole = re.split(BREAKS, host) + re.split(BREAKS, path)[:-1]
        out.append((host + path, rf"^([^/]*\.)?{_literal(host)}(?![^/]){_literal(path)}", [t for t in whole if t], verdict))
    return out


def _literal(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def rule_table(spark: SparkSession, site: list[tuple], general: list[tuple] = PAGE_RULES) -> DataFrame:
    """``rule, pattern, tokens, verdict, named``: site rules, which are reported by name, win over general ones."""
    rows = [(*r, True) for r in site] + [(*r, False) for r in general]
    return spark.createDataFrame(rows, "rule string, pattern string, tokens array<string>, verdict string, named boolean")


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting site rule decides and is named in ``rule``. Without
    one, ``rule`` is null and the general patterns decide; a URL that none of
    them fits is allowed, as are null URLs and those without ``://``. Equal
    URLs are judged once. Existing columns with the new names are replaced.
    """
    host, path = host_and_path(F.col("_url"))
    urls = pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
    urls = urls.withColumn("_site", F.concat(host, path))
    # The empty token stands for rules without a literal.
    tokens = urls.select("_url", "_site", F.explode(F.array_distinct(F.concat(F.split(F.lower("_site"), BREAKS), F.array(F.lit(""))))).alias("token"))
    literals = rules.select("rule", F.explode_outer("tokens").alias("token")).select("rule", F.coalesce(F.lower("token"), F.lit("")).alias("token"))
    common = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = literals.join(common, "token", "left").groupBy("rule").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token"))
    index = rules.join(rarest, "rule")
    fits = tokens.join(index, "token").where(F.expr("_site rlike pattern"))
    best = fits.groupBy("_url").agg(F.max(F.struct("named", F.length("rule").alias("n"), "rule", "verdict")).alias("_best"))
    host, path = host_and_path(F.col(url_col))
    return (pages.drop("host", "path", "rule", "verdict").join(best, F.col(url_col) == F.col("_url"), "left")
            .withColumns({"host": host, "path": path, "rule": F.when(F.col("_best.named"), F.col("_best.rule")),
                          "verdict": F.coalesce("_best.verdict", F.lit("allow"))}).drop("_url", "_best"))
