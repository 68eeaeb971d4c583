"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def salted_semi_join(big: DataFrame, keys: DataFrame, key: str, spread_by: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in ``keys`` (one row per key), spread over ``salts`` tasks per key.

    Every row of ``big`` gets a salt from a hash of ``spread_by`` and every key is repeated once
    per salt, so a key held by a large share of ``big`` is split across many tasks instead of
    landing in one.
    """
    salted_keys = keys.select(key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    return salted.join(salted_keys, [key, "_salt"], "left_semi").drop("_salt")


# Largest keyword table that is copied to every executor for a substring or prefix join.
MAX_BROADCAST_KEYWORDS = 100_000


def _substrings(text: F.Column, length: int, prefix_only: bool) -> F.Column:
    """The substrings of ``text`` with ``length`` characters (only the leading one with ``prefix_only``)."""
    if length == 0:
        return F.when(text.isNotNull(), F.array(F.lit("")))
    if prefix_only:
        return F.when(F.length(text) >= length, F.array(F.substring(text, 1, length)))
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substring(text, i, length)))


def keyword_condition(texts: list[str], prefix: bool = False) -> F.Column:
    """True when the rule's ``keyword`` starts (``prefix``) or occurs in one of the ``texts`` columns."""
    test = (lambda c: F.col(c).startswith(F.col("keyword"))) if prefix else (lambda c: F.col(c).contains(F.col("keyword")))
    cond = test(texts[0])
    for c in texts[1:]:
        cond = cond | test(c)
    return cond


def fits_broadcast(rules: DataFrame, limit: int | None = None) -> bool:
    """Whether a keyword table is small enough (at most ``limit`` rows) to copy to every executor."""
    return rules.count() <= (MAX_BROADCAST_KEYWORDS if limit is None else limit)


def exact_keyword_hits(df: DataFrame, texts: list[str], rules: DataFrame, prefix: bool = False) -> DataFrame:
    """The matches of :func:`keyword_hits` as an equi-join, for keyword tables of any size.

    Each text is expanded into its substrings (or its prefix) of every distinct keyword length,
    and those are joined on equality with the keywords, which Spark shuffles like any other join.
    A text yields as many candidates as it has characters per keyword length. A keyword found in
    a large share of the texts makes its join key hot; AQE's skew-join handling (on in the
    recommended settings) splits that partition across tasks.
    """
    # Distinct keyword lengths: at most the length of the longest keyword, so a short list.
    lengths = sorted(r[0] for r in rules.select(F.length("keyword")).distinct().collect() if r[0] is not None)
    empty = F.array().cast("array<string>")
    pieces = [F.coalesce(_substrings(F.col(c), n, prefix), empty) for c in texts for n in lengths]
    candidates = F.array_distinct(F.flatten(F.array(*pieces))) if pieces else empty
    exploded = df.select("*", F.explode(candidates).alias("_candidate"))
    return exploded.join(rules, exploded["_candidate"] == rules["keyword"], "inner").drop("_candidate")


def keyword_hits(
    df: DataFrame, texts: list[str], rules: DataFrame, prefix: bool = False, limit: int | None = None
) -> DataFrame:
    """Rows of ``df`` paired with every rule whose ``keyword`` occurs in one of the ``texts`` columns.

    With ``prefix=True`` the keyword must start the text; otherwise it may occur anywhere. The
    match is literal and case-sensitive. A keyword table of at most ``limit`` rows (default
    :data:`MAX_BROADCAST_KEYWORDS`) is broadcast and matched with a nested-loop join whose output
    keeps the partitioning of ``df``; a larger one is matched by :func:`exact_keyword_hits`.
    """
    if fits_broadcast(rules, limit):
        return df.join(F.broadcast(rules), keyword_condition(texts, prefix), "inner")
    return exact_keyword_hits(df, texts, rules, prefix)
