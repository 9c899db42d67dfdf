"""Allow and block rules for page addresses, by one sorted sweep.

Hosts are written backwards (`net.example.www.`), so a rule for a host and its
subdomains is an interval of keys and intervals nest or are disjoint. Rules
and pages are range-partitioned by key together and swept in order; the sweep
keeps a stack with one slot for each nesting depth, holding the latest rule
host of that depth. Whatever an address fits is on its stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.session import read_table, stage_table

CORPUS_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""

# The same judgement as a join of every page with every rule, for comparison on small tables.
JUDGE_URLS_SQL = r"""
    WITH parts AS (
        SELECT page_id, url LIKE '%://%' AS ok, regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1) AS h,
               regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2) AS p
        FROM pages
    ), urls AS (
        SELECT page_id,
               CASE WHEN ok THEN translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE '' END AS host,
               CASE WHEN ok THEN p ELSE '' END AS path
        FROM parts
    ), rules(rule_host, rule_path, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ), fits AS (
        SELECT page_id, rule_host || rule_path AS rule, verdict,
               row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS place
        FROM urls JOIN rules
          ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    )
    SELECT u.page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM urls u LEFT JOIN fits f ON u.page_id = f.page_id AND f.place = 1
"""

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """The verdict of the longest rule that fits each page's address.

    `rules`: (host, path, verdict). A rule fits its host and all subdomains
    where the address's path starts with the rule's. Returns one row for each
    row of `pages`: id, host, path, rule (host and path joined, or null) and
    verdict (`default` where no rule fits). An address that is null or lacks
    `://` has an empty host and path and fits nothing, as does a rule without
    a host. Repeated rules count once (the smallest verdict wins).
    """
    stack_rules = (
        rules.where(F.coalesce(F.length("host"), F.lit(0)) > 0)
        .select(_lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
        .groupBy("host").agg(F.collect_list(F.struct("path", "verdict")).alias("rules"))
        .select(_backwards(F.col("host")).alias("key"), "host", "rules")
        .withColumn("depth", F.length("key") - F.length(F.replace("key", F.lit("."), F.lit(""))))
    )
    deepest = stack_rules.agg(F.max("depth")).first()[0] or 0
    address = F.coalesce(F.col(url_col), F.lit(""))
    urls = pages.select(
        F.col(id_col).alias("id"),
        _lower_ascii(F.regexp_extract(address, _ADDRESS, 1)).alias("host"),
        F.regexp_extract(address, _ADDRESS, 2).alias("path"),
    ).withColumn("key", _backwards(F.col("host")))

    # Rules sort before the pages of their own key; ties among pages are split by path and id.
    events = urls.withColumn("is_page", F.lit(True)).unionByName(
        stack_rules.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    swept = stage_table(
        events.repartitionByRange("key", "is_page", "path", "id").withColumn("slice", F.spark_partition_id()),
        "url-sweep",
    )
    slot = F.struct("key", "host", "rules")
    levels = range(1, deepest + 1)

    # What is still on the stack where a slice begins: one row for each slice.
    tops = swept.groupBy("slice").agg(
        F.count("*").alias("n"), *[F.max_by(F.when(F.col("depth") == d, slot), F.when(F.col("depth") == d, F.col("key"))).alias(f"top{d}") for d in levels]
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("slice", *[F.last(f"top{d}", ignorenulls=True).over(earlier).alias(f"top{d}") for d in levels])

    so_far = Window.partitionBy("slice").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    stacked = swept.select(
        "slice", "id", "key", "is_page", F.col("host").alias("page_host"), F.col("path").alias("page_path"),
        *[F.last(F.when(F.col("depth") == d, slot), ignorenulls=True).over(so_far).alias(f"own{d}") for d in levels],
    ).where("is_page").join(F.broadcast(carried), "slice")

    def fitting(level: int) -> Column:
        """The rules of this level's slot that fit, with their length to choose the longest by."""
        host = F.col(f"at{level}.host")
        rules = F.filter(F.col(f"at{level}.rules"), lambda r: F.startswith(F.col("page_path"), r["path"]))
        described = F.transform(rules, lambda r: F.struct(
            (F.length(host) + F.length(r["path"])).alias("size"), F.lit(level).alias("depth"),
            F.concat(host, r["path"]).alias("rule"), r["verdict"].alias("verdict"),
        ))
        return F.when(F.startswith("key", F.col(f"at{level}.key")), described)

    none = F.lit(None).cast("struct<size:int,depth:int,rule:string,verdict:string>")
    best = F.array_max(F.flatten(F.array_compact(F.array(*map(fitting, levels))))) if deepest else none
    return (
        stacked.withColumns({f"at{d}": F.coalesce(f"own{d}", f"top{d}") for d in levels})
        .withColumn("best", best)
        .select(
            F.col("id").alias(id_col), F.col("page_host").alias("host"), F.col("page_path").alias("path"),
            F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page's address by the corpus rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(CORPUS_RULES))
