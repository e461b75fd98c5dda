"""Allow or block pages by rules, with decisions shared between aliases.

Redirects and canonical links make URLs aliases of each other.  A page takes the
longest rule that fits its own URL.  Where none fits, the decisions on its aliases
count: an explicit allow of any of them outranks a block.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)"""
            r"""[^>]*\bcontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s>]+)""")


#: Without its semicolon, a reference before ``=`` or a letter is part of a query: ``&copy=1``.
_ENTITY = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*)(?:;|(?![A-Za-z0-9=;]))")


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, group), F.lit(""))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def address_of(url: Column) -> Column:
    """A URL without scheme and fragment, which name the same page either way."""
    return F.concat(host_of(url), F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url)), _part(url, 3))


def resolve(url: str, reference: str) -> str | None:
    """The absolute URL that a reference in the HTML of page ``url`` names; None where it is malformed."""
    try:
        target = urljoin(url, _ENTITY.sub(lambda m: html.unescape(m[0]), reference))
        parts = urlsplit(target)
        if "/." in parts.path:  # not yet resolved in references that name a host
            target = urljoin(target, parts._replace(scheme="", netloc="").geturl())
        return target
    except ValueError:
        return None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` for each page's canonical link and immediate redirect, made absolute."""
    def task(batches):
        for batch in batches:
            targets = [resolve(*pair) for pair in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], names=["url", "target"])

    tags = F.array(F.regexp_extract(html_col, _CANONICAL, 1), F.regexp_extract(html_col, _REFRESH, 1))
    return (pages.filter(F.col(html_col).rlike("(?i)canonical|refresh"))
            .select(F.col(url_col).alias("url"), F.explode(tags).alias("found"))
            .filter((F.col("found") != "") & (host_of(F.col("url")) != ""))
            .mapInArrow(task, "url string, target string").filter("target is not null"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with the longest fitting ``rule`` and its ``ruled`` verdict.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the path
    starts with the rule's.  Equal length: the longer host, then allow.  Rules are
    looked up once per distinct host, by the ends of its name.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("of_host"),
                    (F.col("verdict") == "allow").alias("allow"), "rule_host", "rule_path", "verdict")
    by_host = (urls.select("host").distinct().withColumn("rule_host", F.explode(ends))
               .join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"),
                     "rule_host")
               .groupBy("host").agg(F.collect_list(rule).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])))
    return (urls.join(by_host, "host", "left").withColumn("best", best)
            .select(*urls.columns, F.concat("best.rule_host", "best.rule_path").alias("rule"),
                    F.col("best.verdict").alias("ruled")))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id",
                url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(id_col, host, path, rule, verdict)``, one row per page.

    ``links`` are the ``(url, target)`` pairs that make aliases, whether or not their
    ends are pages here.  Pages without a rule, by themselves or by an alias, get
    ``default``; so do null URLs and those without ``://``.
    """
    own = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                       address_of(F.col(url_col)).alias("address"))
    ends = links.filter((host_of(F.col("url")) != "") & (host_of(F.col("target")) != ""))
    classes = connected_components(ends.select(address_of(F.col("url")).alias("a"),
                                               address_of(F.col("target")).alias("b")))
    slash = F.locate("/", "node")
    named = classes.select("node", "root", F.substring("node", F.lit(1), slash - 1).alias("host"),
                           F.regexp_extract("node", r"(?s)^[^/]*([^?]*)", 1).alias("path"))
    decided = (match_rules(named, rules).groupBy("root")
               .agg(F.min("ruled").alias("inherited")))  # "allow" sorts before "block"
    inherited = classes.join(decided, "root").select(F.col("node").alias("address"), "inherited")
    return (match_rules(own, rules).join(inherited, "address", "left")
            .select(id_col, "host", "path", "rule", F.coalesce("ruled", "inherited", F.lit(default)).alias("verdict")))
