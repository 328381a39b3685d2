"""Allow and block rules for web pages, applied by a sorted sweep.

A rule is a host and a path prefix; it covers the host with all its subdomains.
Hosts are written in reverse (net.example.blog), so related names sort together,
and a path prefix is an interval of the sorted paths of a host. One sweep over
the sorted URLs and interval ends keeps the stack of open rules: a start opens a
rule, an end returns to the rule around it. Each URL takes the innermost open
rule for every parent domain, and the longest of those decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curalink.llm.common import ascii_lower, replace_columns
from curalink.session import checkpoint_dir
from curalink.tables import read_table

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: (verdict, host, path) of the rules applied to crawled pages.
PAGE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """Rules given as (verdict, host, path) tuples as a table."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _parent_hosts(host: Column, depth: int) -> Column:
    """Reversed names of the host's domains, from one label up to depth labels."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))), lambda n: F.array_join(F.slice(labels, 1, n), ".")
    )


def _interval_ends(rules: DataFrame) -> DataFrame:
    """(host, key, top): where a rule's interval starts or ends, and the rule that
    is innermost from there on (null fields: none)."""
    inner = rules.select("host", "path", F.struct("path", "verdict").alias("rule"))
    prefixes = inner.select(
        "host", "path", F.explode(F.filter(F.sequence(F.lit(0), F.length("path")), lambda n: n < F.length("path"))).alias("n")
    ).select("host", F.col("path").alias("inner"), F.expr("substring(path, 1, n)").alias("path"))
    around = prefixes.join(inner, ["host", "path"]).groupBy("host", "inner").agg(F.max_by("rule", F.length("path")).alias("outer"))
    both = inner.join(around.withColumnRenamed("inner", "path"), ["host", "path"], "left")
    none = F.struct(F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("verdict"))
    start = F.struct(F.encode("path", "UTF-8").alias("key"), F.col("rule").alias("top"))
    # Byte FF follows every UTF-8 text with this prefix.
    end = F.struct(F.concat(F.encode("path", "UTF-8"), F.lit(b"\xff")).alias("key"), F.coalesce("outer", none).alias("top"))
    return both.select("host", F.explode(F.array(start, end)).alias("e")).select("host", "e.key", "e.top")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule_host, rule_path, verdict) for the distinct URLs (host,
    path) that some rule covers."""
    checkpoint_dir(urls.sparkSession)
    clean = (
        rules.select(
            F.array_join(F.reverse(F.split(ascii_lower(F.coalesce("host", F.lit(""))), r"\.")), ".").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"), "verdict",
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))  # "block" over "allow"
    )
    depth = clean.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    ends = _interval_ends(clean)
    top_type = ends.schema["top"].dataType
    points = urls.select("host", "path", F.explode(_parent_hosts(F.col("host"), max(depth, 1))).alias("domain"))
    events = ends.select(
        F.col("host").alias("domain"), "key", F.lit(0).alias("kind"), F.struct(F.col("host").alias("domain"), "top").alias("open"),
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
    ).unionByName(
        points.select(
            "domain", F.encode("path", "UTF-8").alias("key"), F.lit(1).alias("kind"),
            F.lit(None).cast(f"struct<domain:string,top:{top_type.simpleString()}>").alias("open"), "host", "path",
        )
    )
    # The host in the sort key spreads a path that many hosts share.
    ordered = events.repartitionByRange("domain", "key", "kind", "host").withColumn("slice", F.spark_partition_id()).checkpoint()
    # What is open where a slice begins: one row per slice.
    last = ordered.groupBy("slice").agg(
        F.max_by("open", F.when(F.col("kind") == 0, F.struct("domain", "key"))).alias("open")
    )
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("slice", F.last("open", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("slice").orderBy("domain", "key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        ordered.withColumn("current", F.last("open", ignorenulls=True).over(sweep))
        .filter(F.col("kind") == 1)
        .join(F.broadcast(carried), "slice")
        .withColumn("current", F.coalesce("current", "carried"))
        .filter((F.col("current.domain") == F.col("domain")) & F.col("current.top.path").isNotNull())
    )
    plain = F.array_join(F.reverse(F.split("domain", r"\.")), ".")
    found = F.struct(plain.alias("rule_host"), F.col("current.top.path").alias("rule_path"), F.col("current.top.verdict").alias("verdict"))
    size = F.struct(F.length("domain") + F.length("current.top.path"), F.length("domain"))
    return swept.groupBy("host", "path").agg(F.max_by(found, size).alias("r")).select("host", "path", "r.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule (host and path of the deciding rule, or null) and
    verdict to every page.

    The longest rule wins (characters of host and path; then the longer host);
    where a rule is given twice, "block" wins. Pages without a fitting rule, and
    those whose url is null or has no ://, get the default verdict unless a rule
    covers the empty host. Input columns with the added names are replaced."""
    rows = pages.select(F.struct("*").alias("row"))
    url = F.col("row").getField(url_col)
    parsed = rows.select("row", url_host(url).alias("host"), url_path(url).alias("path"))
    matched = match_rules(parsed.select("host", "path").distinct(), rules)
    joined = parsed.join(matched, ["host", "path"], "left")
    return joined.select(
        replace_columns("row", joined, {
            "host": F.col("host"), "path": F.col("path"),
            "rule": F.concat("rule_host", "rule_path"), "verdict": F.coalesce("verdict", F.lit(default)),
        })
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page with its host, path, deciding rule and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
