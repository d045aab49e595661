"""Render conversations for training so that a parser recovers every turn exactly.

A turn is ``<s>role`` + line feed + text + ``</s>``. Marks that occur inside a text would break
the parse. Each conversation is therefore rendered plainly, parsed back and compared with its
source; where the turns differ, its texts are escaped, which the parser undoes.

Escaping puts one backslash behind the first character of a mark (``</s>`` becomes ``<\\/s>``), and
one more into a mark that already has some, so it can always be undone. All work is done by
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
LEARNED_ROLE = "assistant"

# The template's own marks and the instruction marks that other templates use.
_MARK = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED_MARK = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "$1$2$3")


def render(turns: Column, escaped: bool) -> Column:
    """One string for an array of (role, text) turns."""
    def one(turn: Column) -> Column:
        text = escape(turn["text"]) if escaped else turn["text"]
        return F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit("\n"), text, F.lit(CLOSE))
    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a rendered string.

    ``text`` stays as it is written there; ``unescape`` restores it. Whatever doesn't follow the
    grammar shows up as turns that differ from the source's; a role that can't be read is null.
    """
    pieces = F.split(formatted, CLOSE, -1)
    bodies = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        head = F.substring_index(body, "\n", 1)
        return F.struct(F.try_url_decode(F.regexp_replace(head, "^<s>", "")).alias("role"),
                        F.substring(body, F.length(head) + 2, F.length(body)).alias("text"))

    return F.transform(bodies, turn)


def restored(turns: Column) -> Column:
    """Parsed turns with their texts unescaped."""
    return F.transform(turns, lambda t: F.struct(
        t["role"].alias("role"), unescape(t["text"]).alias("text")))


def _evaluated(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` looks at it."""
    return F.transform(F.array(value), use)[0]


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``escaped``, ``exact``.

    ``rows`` has conv_id, turn, role and text. Turns are ordered by turn, then role and text, nulls
    first; repeated rows stay repeated turns. Null roles and texts count as empty, and a null
    conv_id as one conversation. ``loss_spans`` holds the (start, size) of each assistant text
    within ``formatted``, in UTF-8 bytes. ``exact`` says that parsing the result gives the source's
    turns. A conversation becomes one string, so it must fit in one; time grows with its size. An
    empty table gives an empty result.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    head = F.octet_length(F.url_encode("role")) + len(OPEN) + 1
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1)

    def span(text: Column) -> Column:
        size = F.octet_length(text)
        above = F.coalesce(F.sum(head + size + len(CLOSE)).over(before), F.lit(0))
        return F.struct((above + head).cast("int").alias("start"), size.alias("size"))

    placed = turns.select("*", span(F.col("text")).alias("plain"),
                          span(escape(F.col("text"))).alias("marked"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "plain", "marked")))
    conversations = placed.groupBy("conv_id").agg(ordered.alias("placed")).withColumn(
        "turns", F.transform("placed", lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("text"))))

    def is_exact(formatted: Column) -> Column:
        # Read as the parser reads it, unescaping included: only then are the turns the source's.
        return restored(parse(formatted)).eqNullSafe(F.col("turns"))

    plain = conversations.withColumn("formatted", render(F.col("turns"), escaped=False))
    final = plain.withColumn("escaped", ~is_exact(F.col("formatted"))).withColumn(
        "formatted", F.when(F.col("escaped"), render(F.col("turns"), escaped=True))
        .otherwise(F.col("formatted")))
    learned = F.filter("placed", lambda t: t["role"] == LEARNED_ROLE)
    return final.select(
        "conv_id", "formatted",
        F.when(F.col("escaped"), F.transform(learned, lambda t: t["marked"])).otherwise(
            F.transform(learned, lambda t: t["plain"])).alias("loss_spans"),
        "escaped", is_exact(F.col("formatted")).alias("exact"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, taken from the formatted strings alone."""
    turns = F.array_join(F.transform(
        restored(parse(F.col("formatted"))),
        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = _evaluated(F.col("formatted").cast("binary"), lambda data: F.array_join(F.transform(
        "loss_spans", lambda s: unescape(
            F.substring(data, s["start"] + 1, s["size"]).cast("string"))), ""))
    return formatted.select(
        "conv_id", F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped", "exact")
