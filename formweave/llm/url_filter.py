"""URL filter by path templates.

Given rules decide the addresses they fit. The rest are judged by templates: the paths of each host
form a tree, variable segments become wildcards, branches whose labelled addresses fare alike are
merged, and a template is rejected when most of its labelled addresses are blocked. Everything
after the first grouping works on distinct path shapes with counts, not on addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.exact_dedup import ascii_lower
from formweave.llm.tables import read, stored

#: The first rule that is longest wins; a rule is a host and the beginning of a path.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Segments that name one page, such as numbers, dates and long hexadecimal codes.
VARIABLE = r"^(?:[0-9][0-9._-]*(?:\.[A-Za-z]+)?|(?=.*[0-9])[0-9A-Fa-f-]{8,})$"
ANY = "*"
#: Stands for the segment after a path's last one; no segment has a slash.
END = "/"


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``name, verdict`` of the longest rule that fits a host or its parent domain and begins the path, else null."""
    found = F.lit(None)
    for name, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, rest = name.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(name).alias("name"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    strength: float = 4.0,
    blocked_before: float = 0.1,
    depth: int = 8,
) -> DataFrame:
    """Judge every address: ``page_id, host, path, rule, verdict, template, blocked_share``.

    ``blocked_share`` is the share of blocked ones among a template's labelled addresses, smoothed as
    if ``strength`` more had been seen with a share of ``blocked_before``; from one half on the
    template is rejected. A template nobody has labelled is allowed. Segments from the ``depth``-th
    on count as one. Null addresses and those without ``://`` have an empty host and path, and are
    judged like any other. Repeated rows each give a row; other columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    judged = (
        pages.select(F.col(id_col).alias("page_id"), url.alias("url"))
        .select(
            "page_id",
            ascii_lower(F.regexp_extract("url", parts, 1)).alias("host"),
            F.regexp_extract("url", parts, 2).alias("path"),
        )
        .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    )
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", depth)
    shape = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE) | s.contains("/"), ANY).otherwise(s))
    judged = judged.withColumn("shape", shape)
    labelled = F.col("rule").isNotNull().cast("long")
    blocked = F.coalesce(F.col("rule.verdict") == "block", F.lit(False)).cast("long")
    shapes = judged.groupBy("host", "shape").agg(F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
    templates = stored(path_templates(shapes, depth), "templates")
    per_template = templates.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    share = (F.col("blocked") + strength * blocked_before) / (F.col("labelled") + strength)
    verdicts = templates.select("host", "shape", "template").join(
        per_template.select("host", "template", share.alias("blocked_share")), ["host", "template"]
    )
    by_template = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", by_template).alias("verdict"),
        F.concat_ws("/", "template").alias("template"),
        "blocked_share",
    )


def path_templates(shapes: DataFrame, depth: int) -> DataFrame:
    """Add to every ``host, shape, labelled, blocked`` the template that it falls under, from the root downwards.

    The branches of a node are merged into a wildcard when their labels tell no two of them apart:
    every one of them has labels, and its share of blocked addresses is within two standard errors of
    the share of all, or a little more where there are many branches, as some then differ by chance.
    This holds for any number of branches, so addresses without labels never share a template with
    blocked ones just because a host has many sections.
    """
    node = shapes.withColumn("template", F.array().cast("array<string>"))
    levels = shapes.agg(F.max(F.size("shape"))).first()[0] or 0
    for level in range(min(levels, depth)):
        here = Window.partitionBy("host", "template")
        node = node.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit(END)))
        branches = node.groupBy("host", "template", "segment").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("bad")
        )
        literal = ~F.col("segment").isin(ANY, END, "")
        # Merged branches also meet the variable segments, which therefore have to be alike, too.
        joined = ~F.col("segment").isin(END, "")
        total, bad = F.sum(F.when(joined, F.col("n"))).over(here), F.sum(F.when(joined, F.col("bad"))).over(here)
        share = bad / F.greatest(total, F.lit(1))
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.greatest("n", F.lit(1)))
        errors = F.sqrt(4 + 2 * F.log(F.greatest(F.sum(joined.cast("int")).over(here) / 2, F.lit(1.0))))
        apart = (F.col("n") == 0) | (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - share) > errors * error)
        branches = (
            branches.withColumn("literals", F.sum(literal.cast("int")).over(here))
            .withColumn("apart", F.max(joined & apart).over(here))
            .withColumn("merge", (F.col("literals") > 1) & ~F.col("apart"))
            .select("host", "template", "segment", F.when(literal & F.col("merge"), ANY).otherwise(F.col("segment")).alias("name"))
        )
        step = F.when(F.col("name") == END, F.array().cast("array<string>")).otherwise(F.array("name"))
        node = node.join(branches, ["host", "template", "segment"]).select(
            "host", "shape", "labelled", "blocked", F.concat("template", step).alias("template")
        )
    return node


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read(spark, folder, "pages"), RULES)
