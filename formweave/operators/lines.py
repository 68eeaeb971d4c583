"""Free-text and numbered-item PDF pages: lines, labels, blocks and item codes.

Lines keep their 0-based position in the page (``line_no``) so that every later step can order
by it explicitly. All grouping and window keys lead with ``path``; after one repartition of the
pages by ``path`` these operators run without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formweave.functions import WS, strip_whitespace
from formweave.operators.joins import exact_keyword_hits, fits_broadcast, keyword_condition, keyword_hits

# Leading colons and whitespace removed from the value that follows a label.
_LEAD = r"\A[:" + WS[1:-1] + r"]+"


def split_lines(pages: DataFrame) -> DataFrame:
    """Split text on ``"\\n"``, strip each piece, drop blank pieces; ``line_no`` is the piece's position."""
    pieces = pages.filter(F.col("text").isNotNull()).select(
        "path", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    lines = pieces.select("path", "line_no", strip_whitespace("raw").alias("line"))
    return lines.filter(F.col("line") != "")


def numbered_items(lines: DataFrame) -> DataFrame:
    """Pipe-delimited items ``|code|caption|value|``: parts are stripped, blank parts dropped, 3+ parts kept.

    ``code`` is part 0 and ``value`` part 2, so a blank caption shifts the value left.
    """
    piped = lines.filter(F.col("line").startswith("|"))
    parts = F.filter(F.transform(F.split("line", r"\|"), lambda p: strip_whitespace(p)), lambda p: p != "")
    items = piped.select("path", "line_no", parts.alias("parts")).filter(F.size("parts") >= 3)
    return items.select("path", "line_no", F.get("parts", 0).alias("code"), F.get("parts", 2).alias("value"))


def captioned_items(lines: DataFrame, item_rules: DataFrame) -> DataFrame:
    """Items of numbered forms that lost their pipes: a known code, white space, its caption, and a value.

    Code and caption match literally; of several codes that fit, the longest counts. Colons and white space
    before the value are dropped, and a line without a value is no item. Columns as in :func:`map_item_codes`.
    """
    rules = item_rules.select(F.col("code").alias("keyword"), "caption", "field")
    rest = F.substr("line", F.length("keyword") + 1)
    caption_on = F.regexp_replace(rest, r"\A" + WS + "++", "")
    value = F.regexp_replace(F.substr(caption_on, F.length("caption") + 1), _LEAD, "")
    fits = (caption_on != rest) & caption_on.startswith(F.col("caption"))
    found = keyword_hits(lines, ["line"], rules, prefix=True).filter(fits)
    item = F.struct(F.col("keyword").alias("code"), "field", value.alias("value"))
    items = found.groupBy("path", "line_no").agg(F.max_by(item, F.length("keyword")).alias("item"))
    return items.select("path", "line_no", "item.*").filter("value != ''")


def map_item_codes(items: DataFrame, item_rules: DataFrame) -> DataFrame:
    """Look item codes up in the item rules by exact string equality; unknown codes are dropped."""
    codes = item_rules.select("code", "field")
    return items.join(codes, "code", "inner").select("path", "line_no", "code", "field", "value")


def _tagged(lines: DataFrame, rules: DataFrame, prefix: bool, order) -> DataFrame:
    """Every line with the best matching rule as ``tag`` (null when no keyword matches).

    A keyword table within the broadcast bound is left-joined with a broadcast nested loop, which
    keeps the lines' partitioning. A larger one is matched exactly by an equi-join, and each line
    also enters once without a rule so that lines matching nothing keep a row; that row's
    ordering is null, which min_by skips wherever a real match exists.
    """
    lines = lines.select("path", "line_no", "line")
    if fits_broadcast(rules):
        joined = lines.join(F.broadcast(rules), keyword_condition(["line"], prefix), "left")
    else:
        bare = lines.select("*", *[F.lit(None).cast(t).alias(c) for c, t in rules.dtypes])
        joined = exact_keyword_hits(lines, ["line"], rules, prefix).unionByName(bare)
    best = F.min_by(F.struct("field", "keyword"), F.when(F.col("keyword").isNotNull(), order))
    return joined.groupBy("path", "line_no", "line").agg(best.alias("tag"))


def tag_lines_by_prefix(lines: DataFrame, keyword_rules: DataFrame, compat: bool = False) -> DataFrame:
    """Tag each line with the lowest ``(field_rank, keyword_rank)`` keyword that starts it.

    ``head`` is the rest of the line after the keyword with leading colons and whitespace removed.
    With ``compat=True`` it is the legacy extractor's reading: only the single character after
    the keyword, or ``""`` if it is a colon; the extra column ``bad`` marks a line equal to its
    keyword, which made the legacy extractor fail on the whole document.
    """
    kw = keyword_rules.select("field", "field_rank", "keyword", "keyword_rank")
    tagged = _tagged(lines, kw, True, F.struct("field_rank", "keyword_rank"))
    rest = F.substring(F.col("line"), F.length("tag.keyword") + 1, 1 << 30)
    if compat:
        one = F.substring(rest, 1, 1)
        head = F.when(one == ":", F.lit("")).otherwise(one)
    else:
        head = F.regexp_replace(rest, _LEAD, "")
    cols = [
        "path",
        "line_no",
        "line",
        F.col("tag.field").alias("field"),
        F.when(F.col("tag").isNotNull(), head).alias("head"),
    ]
    if compat:
        cols.append((F.col("tag").isNotNull() & (F.length(rest) == 0)).alias("bad"))
    return tagged.select(*cols)


def tag_lines_by_phrase(lines: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Tag lines containing a field's first keyword anywhere; the lowest field rank wins.

    ``head`` is the text after the first occurrence of the keyword, stripped, colon kept.
    """
    kw = keyword_rules.filter(F.col("keyword_rank") == 0).select("field", "field_rank", "keyword")
    tagged = _tagged(lines, kw, False, F.col("field_rank"))
    start = F.instr(F.col("line"), F.col("tag.keyword")) + F.length("tag.keyword")
    head = strip_whitespace(F.substring(F.col("line"), start, 1 << 30))
    return tagged.select(
        "path",
        "line_no",
        "line",
        F.col("tag.field").alias("field"),
        F.when(F.col("tag").isNotNull(), head).alias("head"),
    )


def carry_field_forward(tagged: DataFrame) -> DataFrame:
    """Attach untagged lines to the nearest tagged line above; ``block_no`` counts tagged lines so far.

    Lines before the first tagged line are dropped, and a repeated label starts a new block.
    """
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [c for c in tagged.columns if c not in ("path", "line_no", "line", "field", "head")]
    blocks = tagged.select(
        "path",
        "line_no",
        F.count("field").over(w).cast("int").alias("block_no"),
        F.last("field", ignorenulls=True).over(w).alias("field"),
        "line",
        "head",
        *extra,
    )
    return blocks.filter(F.col("block_no") >= 1)


def assemble_blocks(blocks: DataFrame, keep_empty_head: bool = False) -> DataFrame:
    """Join a block's head and continuation lines with single spaces, in line order.

    An empty head is left out; ``keep_empty_head=True`` keeps it, which gives the legacy
    extractor's leading space.
    """
    is_head = F.col("head").isNotNull()
    head = F.col("head") if keep_empty_head else F.nullif(F.col("head"), F.lit(""))
    piece = F.when(is_head, head).otherwise(F.col("line"))
    grouped = blocks.groupBy("path", "block_no", "field").agg(
        F.array_sort(F.collect_list(F.struct("line_no", piece.alias("piece")))).alias("pieces")
    )
    value = F.array_join(F.transform("pieces", lambda p: p["piece"]), " ")
    return grouped.select("path", "block_no", "field", value.alias("value"))


def last_value_wins(blocks: DataFrame) -> DataFrame:
    """Per document and field, the value of the block with the greatest ``block_no``."""
    return blocks.groupBy("path", "field").agg(F.max_by("value", "block_no").alias("value"))


def numbered_values(mapped: DataFrame, combine: tuple[str, ...] = ("equipment",)) -> DataFrame:
    """Field values of numbered forms from mapped items; per field the item with the greatest line wins.

    Fields in ``combine`` join the last value of each of their codes, in code order, with ", "
    (so items 6.1 and 6.2 both reach the equipment field). Helper fields such as the phone and
    the extra requirements are returned like any other field; the record step appends them.
    """
    last_by_field = mapped.groupBy("path", "field").agg(F.max_by("value", "line_no").alias("value"))
    if combine:
        per_code = (
            mapped.filter(F.col("field").isin(list(combine)))
            .groupBy("path", "field", "code")
            .agg(F.max_by("value", "line_no").alias("value"))
        )
        joined = per_code.groupBy("path", "field").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("code", "value"))), lambda x: x["value"]), ", ")
            .alias("value")
        )
        last_by_field = last_by_field.filter(~F.col("field").isin(list(combine))).unionByName(joined)
    return last_by_field
