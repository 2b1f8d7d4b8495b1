"""Block and allow decisions for web pages, carried over redirects and canonical links.

A rule names a site and the beginning of a path, such as ``example.net/en/``.
Pages that no rule fits take the decision of their aliases: all addresses that
redirects and canonical links connect, in whatever direction and over however
many steps.

Everything is a built-in DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.components import connected_components
from mixwell.sources.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host labels in front of a site's name that lead to the same pages.
ALIAS_LABELS = "www|m"
#: Query parameters that only tell where a visitor came from.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"

#: The decisions that :func:`page_verdicts` applies.
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_part(url: str, group: int) -> Column:
    """Host (1, lower-case) or path (2) of an address; empty without ``://``."""
    part = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part, UPPER, LOWER) if group == 1 else part


def canonical_form(url: str) -> Column:
    """An address without scheme, alias label, tracking parameters, fragment and last slash."""
    host = F.regexp_replace(url_part(url, 1), rf"^({ALIAS_LABELS})\.(?=[^.]+\.)", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.concat(host, F.regexp_replace(url_part(url, 2), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def declared_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of the canonical links and redirects that pages declare in ``html``.

    Relative targets are completed with the page's own address.  Null and empty
    pages, and those without an address, declare nothing.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^<>]*+>"), F.lit(0))
    kind = r"""(?i)\b(?:rel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh)\b"""
    found = pages.where("contains(url, '://')").select("url", F.explode(F.filter(tags, lambda t: t.rlike(kind))).alias("tag"))
    target = F.regexp_extract("tag", r"""(?i)\b(?:href|url)\s*=\s*["']?([^"'\s>]+)""", 1)
    found = found.select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("to")).where("to <> ''")
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    whole = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.substring_index("url", "//", 1), F.col("to")))
        .when(F.col("to").startswith("/"), F.concat(site, F.col("to")))
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), F.col("to")))
    )
    return found.select("url", whole.alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` for every address that a rule fits.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  The longest counts; of equally long ones that with the longer host,
    and of the same rule with both verdicts, allow.
    """
    site, start = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    rules = rules.where("contains(rule, '/')").select("rule", "verdict", site.alias("site"), start.alias("start"))
    # No host needs more of its last labels than the longest rule has.
    most = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 1
    ends = F.array(*(F.substring_index("host", ".", -n) for n in range(1, most + 1)))
    tried = urls.select("url", url_part("url", 1).alias("host"), url_part("url", 2).alias("path"))
    tried = tried.select("url", "path", F.explode(F.array_distinct(ends)).alias("site"))
    fit = tried.join(rules, "site").where("startswith(path, start)")
    best = F.struct(F.length("rule"), F.length("site"), F.col("verdict") == "allow", "rule", "verdict")
    return fit.groupBy("url").agg(F.max(best).alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(spark: SparkSession, pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """The decision for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``), ``links`` has
    ``url`` and ``target``.  Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``via``, which says where the decision comes from:

    * ``rule``: the longest rule that fits the page itself;
    * ``alias``: the page has no rule, but one of its aliases has.  If they
      disagree, an allowed alias outweighs blocked ones;
    * ``default``: neither has a rule, and the page is allowed.

    Every address is linked with its :func:`canonical_form`, so spellings of one
    address are aliases too.  Null addresses and those without ``://`` have an
    empty host and path and the default.  Repeated rows are kept.
    """
    pages = pages.select("page_id", "url")
    links = links.select("url", "target").where("contains(url, '://') and contains(target, '://')")
    urls = pages.select("url").where("contains(url, '://')").union(links.select("url")).union(links.select("target")).distinct()
    same = urls.select(F.col("url").alias("a"), canonical_form("url").alias("b"))
    groups = connected_components(same.union(links)).withColumnRenamed("node", "url")
    ruled = fitting_rules(urls, rules)
    decided = groups.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("passed"))
    passed = groups.join(decided, "component").select("url", "passed")
    known = passed.join(ruled, "url", "left")
    via = F.when(F.col("rule").isNotNull(), "rule").when(F.col("passed").isNotNull(), "alias").otherwise("default")
    return pages.join(known, "url", "left").select(
        "page_id",
        url_part("url", 1).alias("host"),
        url_part("url", 2).alias("path"),
        "rule",
        F.coalesce("verdict", "passed", F.lit("allow")).alias("verdict"),
        via.alias("via"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of ``pages`` the standing rules allow, by themselves or through an alias."""
    pages = table(spark, root, "pages")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(spark, pages, rules, declared_links(pages))
