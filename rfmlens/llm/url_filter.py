"""Decide which URLs to keep: by host and path rules, and by a character model for the rest.

Two character models, of the URLs that the rules allow and of those they block, give every
character a probability after up to three characters before it, mixed with the shorter
contexts.  A URL is kept if its log-likelihood ratio per character is above a limit that
lies between the two groups.  Every character sequence has its own counts, in a table that
grows with the URLs and is joined to their characters, so no task holds all of it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import read_table, with_fields
from rfmlens.session import materialize

ORDER = 4
#: The weight of the shorter context's estimate, in characters seen.
SMOOTHING = 4.0
#: (verdict, host, path): for the host, its subdomains and paths that begin so; the longest wins.
RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]], value: int | None) -> Column:
    """The longest fitting rule, or its verdict; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        found = F.when(fits, F.lit(rule[1] + rule[2] if value is None else rule[value])).otherwise(found)
    return found


def _places(address: Column) -> Column:
    """For every character of a text that is not empty, the sequence of it and up to three before it."""
    at = F.sequence(F.lit(1), F.length(address))
    return F.transform(at, lambda i: address.substr(F.greatest(i - ORDER + 1, F.lit(1)), F.least(i, F.lit(ORDER))))


def _ratios(known: DataFrame, totals: list[int]) -> DataFrame:
    """The log-likelihood ratio of the last character of every sequence, after those before it.

    ``known`` has each sequence with how often it ends at a character of allowed (n0) and of
    blocked URLs (n1); ``totals`` are the sums of both.
    """
    size, place = F.length("place"), F.col("place")
    ends = F.transform(F.sequence(F.lit(1), size), lambda n: place.substr(size - n + 1, n))
    counts = known.select(F.explode(ends).alias("gram"), "n0", "n1").groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    counts = materialize(counts)  # joined from a shuffle of its own, so that Spark can split frequent sequences
    # The last n characters, and these without the last.
    parts = [F.when(size >= n, F.struct(F.lit(f"held{n}").alias("part"), place.substr(size - n + 1, F.lit(n)).alias("gram"))) for n in range(1, ORDER + 1)]
    parts += [F.when(size >= n, F.struct(F.lit(f"before{n}").alias("part"), place.substr(size - n + 1, F.lit(n - 1)).alias("gram"))) for n in range(2, ORDER + 1)]
    looked_up = known.select("place", F.explode(F.array_compact(F.array(*parts))).alias("p")).select("place", "p.*").join(counts, "gram")
    names = [f"held{n}" for n in range(1, ORDER + 1)] + [f"before{n}" for n in range(2, ORDER + 1)]
    seen = looked_up.groupBy("place").agg(*[F.sum(F.when(F.col("part") == name, F.col(f"n{side}"))).alias(f"{name}_{side}") for name in names for side in (0, 1)])
    for side, total in enumerate(totals):
        seen = seen.withColumn(f"p{side}", (F.col(f"held1_{side}") + 1) / F.lit(total + 256.0))
        for n in range(2, ORDER + 1):
            longer = (F.col(f"held{n}_{side}") + SMOOTHING * F.col(f"p{side}")) / (F.col(f"before{n}_{side}") + SMOOTHING)
            seen = seen.withColumn(f"p{side}", F.when(size >= n, longer).otherwise(F.col(f"p{side}")))
    # Decimals add up to the same sum in any order.
    return seen.select("place", (F.ln("p0") - F.ln("p1")).cast("decimal(18,12)").alias("ratio"))


def _scores(urls: DataFrame) -> DataFrame | None:
    """address, ruled and the mean ratio per character of every URL; None if the rules allow or block nothing."""
    urls = materialize(urls.distinct().withColumn("id", F.monotonically_increasing_id()))
    places = urls.select("id", "ruled", F.explode(_places(F.col("address"))).alias("place"))
    sides = [F.count_if(F.coalesce(F.col("ruled") == verdict, F.lit(False))).alias(f"n{k}") for k, verdict in enumerate(("allow", "block"))]
    known = materialize(places.groupBy("place").agg(*sides))
    totals = list(known.agg(F.sum("n0"), F.sum("n1")).first())
    if not all(totals):
        return None
    found = places.select("id", "place").join(materialize(_ratios(known, totals)), "place").groupBy("id").agg(F.sum("ratio").cast("double").alias("sum"))
    return materialize(urls.join(found, "id").select("address", "ruled", (F.col("sum") / F.length("address")).alias("ratio")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict ("allow" or "block") for column url.

    A URL that no rule fits is judged by the character models, which learn from all URLs that
    some rule fits, each taken once.  Without a host it is blocked; if the rules allow or
    block nothing, all the rest is allowed.  All other columns stay; those named like a
    result are replaced.
    """
    lower = lambda text: F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    host = lower(_part(F.col("url"), 1))
    path = _part(F.col("url"), 2)
    # The models read the whole URL, also its query; only scheme and host have no case.
    start = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    address = F.concat(lower(start), F.col("url").substr(F.length(start) + 1, F.length("url")))
    scored = _scores(pages.where(host != "").select(address.alias("address"), _rule(host, path, rules, 0).alias("ruled")))
    method = F.when(host == "", F.lit("block")).otherwise(F.lit("allow"))
    if scored is not None:
        of = {r["ruled"]: r for r in scored.where("ruled is not null").groupBy("ruled").agg(F.mean("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
        a, b = of["allow"], of["block"]
        wide = (a["spread"] + b["spread"]) or 1.0
        limit = b["mean"] + (a["mean"] - b["mean"]) * ((b["spread"] / wide) if a["spread"] + b["spread"] else 0.5)
        judged = scored.where("ruled is null").select(F.col("address").alias("_address"), F.col("ratio").alias("_ratio"))
        pages = pages.withColumn("_address", address).join(judged, "_address", "left")
        method = F.when(F.col("_ratio") >= limit, F.lit("allow")).otherwise(F.lit("block"))
    result = F.struct(
        host.alias("host"), path.alias("path"), _rule(host, path, rules, None).alias("rule"),
        F.coalesce(_rule(host, path, rules, 0), method).alias("verdict"),
    )
    return with_fields(pages, result, ["host", "path", "rule", "verdict"]).drop("_address", "_ratio")


def page_url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
