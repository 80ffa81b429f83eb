"""Judge URLs by allow and block rules for hosts and paths.

A rule such as ``example.org/es/`` fits its host, all subdomains, and every path
that starts with its own.  With a host's labels reversed (``org.example``), a
host and its parents are prefixes of one key, and the paths that a rule fits
form an interval in sorted order.  Rules and URLs are therefore merged in order
of key and path; going through them, the rules whose interval is still open form
a stack.  Any two intervals are nested or apart, so each rule can carry the
stack that holds where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

#: Verdict on URLs that no rule fits.
DEFAULT = "allow"
#: URLs of one host key that are sorted together; a larger host is divided.
RUN = 10_000

#: Host, path and verdict of the rules for the crawled pages.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _reversed(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule (host, path, verdict) with all rules open where it starts, longest first.

    Returns key, path and stack.  Of rules with the same host and path, block wins.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = rules.select(
        F.array_join(_reversed("host"), ".").alias("key"),
        "path",
        F.struct(
            F.length("path").alias("length"), "path", F.concat("host", "path").alias("rule"), "verdict"
        ).alias("entry"),
    )
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    within = keyed.select("key", "path", F.explode(starts).alias("outer_path"))
    outer = keyed.select("key", F.col("path").alias("outer_path"), "entry")
    return (
        within.join(outer, ["key", "outer_path"])
        .groupBy("key", "path")
        .agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))
    )


def judge(urls: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Add ``rule`` and ``verdict`` to distinct ``urls`` (host, path).

    The longest fitting rule wins; without any, ``rule`` is null and the verdict
    is ``default``.  ``rules`` has host, path (starting with a slash) and verdict.
    A null host or path fits no rule; repeated urls give repeated rows, and an
    empty table none.
    """
    stacks = rule_stacks(rules)
    labels = _reversed("host")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), ".")
    )
    keys = urls.select("host", "path", F.explode(parents).alias("key"))
    ruled = keys.join(stacks.select("key").distinct(), "key")
    parts = ruled.groupBy("key").agg(F.floor(F.count(F.lit(1)) / RUN + 1).cast("int").alias("parts"))
    dealt = ruled.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("host", "path"), F.col("parts")))
    starts = stacks.join(parts, "key").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1))
    )
    merged = starts.drop("parts").unionByName(dealt.drop("parts"), allowMissingColumns=True)
    # Else the window would take over the partitioning of a join on the key alone, with a common key in one task.
    merged = merged.repartition("key", "part")
    sweep = Window.partitionBy("key", "part").orderBy("path", F.col("host").asc_nulls_first())
    open_rules = F.last("stack", ignorenulls=True).over(sweep)
    fits = F.filter("open", lambda r: F.col("path").startswith(r["path"]))
    longest = (
        merged.withColumn("open", open_rules)
        .where("host is not null")
        .select("host", "path", F.get(fits, F.lit(0)).alias("fit"))
        .groupBy("host", "path")
        .agg(F.max_by("fit", F.length("fit.rule")).alias("fit"))
    )
    return urls.join(longest, ["host", "path"], "left").select(
        "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages`` by :data:`PAGE_RULES`."""
    host, path = host_and_path("url")
    pages = read_table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    verdicts = judge(pages.select("host", "path").distinct(), rules)
    return pages.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


#: The same result by comparing every page with every rule, in DuckDB SQL.
PAGE_VERDICTS_SQL = r"""
WITH rules(h, p, v) AS (VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
rest AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r
  FROM pages),
parsed AS (
  SELECT page_id,
         translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rest),
best AS (
  SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(v, length(h || p)) AS verdict
  FROM parsed JOIN rules ON (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
  GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN best USING (page_id)
"""
