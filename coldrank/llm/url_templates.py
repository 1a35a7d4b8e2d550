"""Filter urls by rules, and by path templates where no rule fits.

Rules name a host and the start of a path, and fit that host and all its subdomains;
the longest one decides. The urls that rules or known labels decide teach the rest:
each host has a tree of path templates, built one path segment at a time. Segments
that recur keep their name; all others (numbers, titles) become a wildcard. Branches
whose labels and shape do not differ by more than chance are merged. A template is
rejected when the share of blocked urls among its labelled ones, smoothed towards one
half, is high, and then rejects its unlabelled urls too. A template with few or no
labels rejects nothing.

Rows never meet in one task for being on the same host: counts are combined before they
are shuffled, and rows are joined with the few named branches of their node only.

Results for odd rows: a null url, or one without '://', has an empty host and path, no
rule, and is allowed; repeated urls count as often as they occur; other columns are
kept, but host, path, rule, verdict, template and purity replace columns of those
names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldrank.llm.common import read_table
from coldrank.operators.joins import salted_join
from coldrank.session import reliable_checkpoint

BLOCK, ALLOW = "block", "allow"
SHOP_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

# A segment keeps its name when it has this share of its node's urls, and at least so many.
NAMED_SHARE, NAMED_ROWS = 0.01, 5
# Branches are merged when their rates differ by less than so many standard errors.
SIMILAR = 2.0
# Segments below this depth all belong to the wildcard that ends the template.
DEPTH = 8
# A template counts as if it had so many more labelled urls, half of them blocked.
SMOOTHING = 5.0
REJECTED_PURITY = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path without query or fragment; both empty without '://'."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ('host/path') that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        owner, slash, start = rule.partition("/")
        fits = ((host == owner) | host.endswith(f".{owner}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _alike(count: str, of: str, order) -> Column:
    """Whether a branch has the rate count / of of the branch before it, but for chance."""
    n, m = F.col(of), F.lag(of).over(order)
    x, y = F.col(count), F.lag(count).over(order)
    pooled = (x + y) / (n + m)
    return F.abs(x / n - y / m) <= SIMILAR * F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))


def named_branches(rows: DataFrame, depth: int) -> DataFrame:
    """(host, template, step, name) for the segments at `depth` that recur, merged ones under one name."""
    node = ["host", "template"]
    rows = rows.filter(F.size("steps") > depth).withColumn("step", F.get("steps", F.lit(depth)))
    counts = [
        F.count(F.lit(1)).alias("rows"), F.count("blocked").alias("labelled"), F.count_if("blocked").alias("n_blocked"),
        F.count_if(F.size("steps") == depth + 1).alias("n_ends"),
    ]
    steps = rows.groupBy(*node, "step").agg(*counts).filter(F.col("rows") >= NAMED_ROWS)
    totals = rows.groupBy(*node).agg(F.count(F.lit(1)).alias("total"))
    steps = salted_join(steps, totals, node).filter(F.col("rows") >= F.col("total") * NAMED_SHARE)
    # at most 1 / NAMED_SHARE branches are left in a node, so a window over them is small
    order = Window.partitionBy(*node).orderBy(F.col("n_blocked") / F.greatest("labelled", F.lit(1)), "step")
    known = (F.col("labelled") >= NAMED_ROWS) & (F.lag("labelled").over(order) >= NAMED_ROWS)
    same = F.coalesce(known & _alike("n_blocked", "labelled", order) & _alike("n_ends", "rows", order), F.lit(False))
    merged = steps.withColumn("new", (~same).cast("int")).withColumn("branch", F.sum("new").over(order))
    names = F.sort_array(F.collect_list("step").over(Window.partitionBy(*node, "branch")))
    return merged.select(*node, "step", F.array_join(names, "|").alias("name"))


def judge(urls: DataFrame, rules: dict[str, str], blocked: Column | None = None) -> DataFrame:
    """urls (url, ...) with (host, path, rule, verdict, template, purity).

    blocked is true or false for urls whose verdict is known otherwise, as from a review by hand, and null for
    the rest; it teaches the templates, but only rules decide a url by themselves.
    """
    host, path = host_and_path(F.col("url"))
    rows = urls.drop("rule", "verdict", "template", "purity").withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    rows = rows.withColumn("verdict", by_rule)
    rows = rows.withColumn("blocked", F.coalesce(blocked, F.col("verdict") == BLOCK) if blocked is not None else F.col("verdict") == BLOCK)
    steps = F.filter(F.split("path", "/"), lambda step: step != "")
    rows = reliable_checkpoint(rows.withColumns({"steps": steps, "template": F.lit("")}))
    deepest = rows.agg(F.max(F.size("steps"))).first()[0] or 0
    for depth in range(min(deepest, DEPTH)):
        names = reliable_checkpoint(named_branches(rows, depth))
        rows = salted_join(rows.withColumn("step", F.get("steps", F.lit(depth))), names, ["host", "template", "step"], "left")
        grown = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
        rows = rows.withColumn("template", F.when(F.col("step").isNull(), F.col("template")).otherwise(grown)).drop("step", "name")
        rows = reliable_checkpoint(rows)
    purity = (F.count_if("blocked") + SMOOTHING / 2) / (F.count("blocked") + SMOOTHING)
    templates = rows.groupBy("host", "template").agg(purity.alias("purity"))
    rows = salted_join(rows, templates, ["host", "template"], "left")
    learned = F.when(F.col("purity") >= REJECTED_PURITY, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return rows.withColumn("verdict", F.coalesce("verdict", learned)).drop("blocked", "steps")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, SHOP_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
