"""Allow and block rules for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions that a rule could state for it: each
of its host suffixes with each of its path prefixes, at the lengths that occur
among the rules. Expressions and rules meet in an equi-join on a short hash
prefix; the full digest then confirms a hit, and the longest rule decides. The
rule table may be as large as a blocklist of millions of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (action, host, path) of the default rules.
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(page_id, url)``.

    ``rules`` has ``action``, ``host`` and ``path``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; the longest
    fitting rule decides, and of equally long ones the one with the longer host.
    Without one, ``rule`` is null and ``verdict`` is ``default``. A null URL or
    one without ``://`` has an empty host and path and fits no rule. Of rules
    with the same host and path, ``block`` wins over ``allow``. Other columns of ``pages`` are dropped; repeated rows stay.
    """
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    rules = rules.withColumn("digest", _digest(F.col("host"), F.col("path"))).withColumn("short", F.substring("digest", 1, 8))
    # Hosts have at most 127 labels and rule paths few lengths, whatever the number of rules.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    pages = pages.select("page_id", "url")
    urls = pages.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when((labels >= s.labels) & (F.length("path") >= s.chars), F.struct(F.substring_index("host", ".", -s.labels).alias("host"), F.substring("path", 1, s.chars).alias("path")))
        for s in shapes
    ]
    tried = urls.select("url", F.explode(F.array_compact(F.array(*expressions))).alias("e")) if expressions else urls.select("url", F.struct("host", "path").alias("e")).where("false")
    tried = tried.select("url", _digest(F.col("e.host"), F.col("e.path")).alias("tried")).withColumn("short", F.substring("tried", 1, 8))
    hits = tried.join(rules, "short").where(F.col("tried") == F.col("digest"))
    best = F.max(F.struct((F.length("host") + F.length("path")).alias("chars"), F.length("host").alias("host_chars"), F.concat("host", "path").alias("rule"), "action"))
    decided = hits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.action")
    return pages.join(decided, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )


#: The default rules applied one by one.
URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(rule, host, path, action) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow'))
SELECT p.page_id, any_value(p.host) AS host, any_value(p.path) AS path,
       arg_max(r.rule, length(r.rule)) AS rule, coalesce(arg_max(r.action, length(r.rule)), 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
GROUP BY p.page_id
"""


def url_verdicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every page with the verdict of the default rules on its URL."""
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    return judge_urls(spark.read.parquet(f"{raw_dir}/pages.parquet"), rules)
