"""Chat records of many layouts as training text with a loss mask.

Datasets keep conversations in different layouts: lists of messages, instructions with an answer, prompts
with a response. The nested field paths of a record are hashed into a fingerprint, which selects the
declared mapping from that layout to turns. Only built-in functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """How a layout's fields become turns.

    ``fields`` are (path, role) in the order of their turns. For a layout with a list, ``items`` names the list, and the
    fields in it that hold role and text. ``optional`` paths may be missing; ``roles`` renames roles.
    """

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    items: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def fingerprints(self) -> list[str]:
        paths = {p for p, _ in self.fields}
        if self.items:
            paths |= {f"{self.items[0]}[].{f}" for f in self.items[1:]}
        return [_digest(sorted(paths - set(gone))) for n in range(len(self.optional) + 1) for gone in combinations(self.optional, n)]


LAYOUTS = (
    Layout("messages", items=("messages", "role", "content")),
    Layout("exchange", items=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction", (("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("system", "input")),
    Layout("prompt", (("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
)

# Marks around a turn of a role; the last pair is for any other role, which is written before [TEXT].
MARKS = (("system", "<<SYS>>", "<</SYS>>"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"), (None, "[ROLE]", "[/ROLE]"))
_MARK = r"(/?s>|</?SYS>>|/?(?:INST|ROLE|TEXT)\])"
_TURN = r"(?s)(?:(<<SYS>>)|(\[INST\])|(<s>)|\[ROLE\](.*?)\[TEXT\])(.*?)(?:<</SYS>>|\[/INST\]|</s>|\[/ROLE\])"


def escape(text: Column) -> Column:
    """Put a backslash into whatever reads as a mark, or as an escaped one, so that texts hold no marks."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2$3")


def chat_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` (a JSON text in ``record``) with ``layout`` and ``turns``, an array of (role, text).

    Fields that no layout knows are ignored. A record of an unknown layout, null or not JSON, has null for both. Null
    roles and texts are empty. Text after a record's JSON value is ignored.
    """
    lists = sorted({x.items[0] for x in layouts if x.items})
    inner = sorted({f for x in layouts if x.items for f in x.items[1:]})
    plain = sorted({p for x in layouts for p, _ in x.fields})
    doc = F.col("_doc")
    kind = lambda path: F.schema_of_variant(F.try_variant_get(doc, f"$.{path}", "variant"))
    names = lambda path: F.array_distinct(F.regexp_extract_all(kind(path), F.lit(r"`?(\w+)`?: "), 1))
    within = lambda path: F.transform(F.filter(F.coalesce(names(path), F.array().cast("array<string>")), lambda x: x.isin(inner)), lambda x: F.concat(F.lit(f"{path}[]."), x))
    paths = F.concat(
        *map(within, lists),
        F.filter(F.array(*(F.when(kind(p).isNotNull(), p) for p in plain)), lambda x: x.isNotNull()))
    known = {f: x.name for x in layouts for f in x.fingerprints()}
    layout = F.create_map(*(F.lit(v) for pair in known.items() for v in pair))[F.sha2(F.array_join(F.array_sort(paths), "\n"), 256)]
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for x in layouts:
        turns = F.when(F.col("layout") == x.name, _turns_of(x, doc)).otherwise(turns)
    return (records.withColumn("_doc", F.try_parse_json(F.col("record"))).withColumn("layout", layout).withColumn("turns", turns).drop("_doc"))


def _turns_of(layout: Layout, doc: Column) -> Column:
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if layout.items:
        path, role, text = layout.items
        found = F.try_variant_get(doc, f"$.{path}", f"array<struct<`{role}`:string,`{text}`:string>>")
        renamed = lambda r: F.coalesce(F.create_map(*(F.lit(v) for pair in layout.roles for v in pair))[r], r) if layout.roles else r
        return F.transform(found, lambda x: turn(renamed(x[role]), x[text]))
    fields = F.array(*(F.when(F.schema_of_variant(F.try_variant_get(doc, f"$.{p}", "variant")).isNotNull(),
                              turn(F.lit(role), F.try_variant_get(doc, f"$.{p}", "string"))) for p, role in layout.fields))
    return F.filter(fields, lambda x: x.isNotNull())


def format_chats(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted``, its turns as marked text, and ``loss``, the spans (start from 0, length) to learn from.

    The spans cover the texts of assistant turns, in code points. Null turns give null for both.
    """
    role, text = lambda t: t["role"], lambda t: escape(t["text"])

    def part(t: Column) -> Column:
        first, last = F.concat(F.lit("[ROLE]"), escape(role(t)), F.lit("[TEXT]")), F.lit("[/ROLE]")
        for name, before, after in MARKS[:-1]:
            first, last = F.when(role(t) == name, before).otherwise(first), F.when(role(t) == name, after).otherwise(last)
        return F.struct(first.alias("before"), text(t).alias("text"), last.alias("after"), (role(t) == "assistant").alias("learn"))

    parts = F.col("_parts")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        at = state["at"] + F.length(p["before"])
        span = F.array(F.struct(at.alias("start"), F.length(p["text"]).alias("length")))
        return F.struct((at + F.length(p["text"]) + F.length(p["after"])).alias("at"), F.when(p["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (chats.withColumn("_parts", F.transform("turns", part))
            .withColumn("formatted", F.array_join(F.transform(parts, lambda p: F.concat(p["before"], p["text"], p["after"])), ""))
            .withColumn("loss", F.aggregate(parts, start, add, lambda s: s["spans"])).drop("_parts"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of, as an array of (role, text)."""
    groups = [F.regexp_extract_all(formatted, F.lit(_TURN), i) for i in range(1, 6)]
    zipped = F.arrays_zip(*(g.alias(f"g{i}") for i, g in enumerate(groups)))
    role = lambda x: F.when(x["g0"] != "", "system").when(x["g1"] != "", "user").when(x["g2"] != "", "assistant").otherwise(unescape(x["g3"]))
    return F.transform(zipped, lambda x: F.struct(role(x).alias("role"), unescape(x["g4"]).alias("text")))


def learnt_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id, record) and describe what reads back from the formatted text."""
    done = format_chats(chat_turns(records)).select("conv_id", "layout", "formatted", "loss")
    done = done.withColumn("back", read_turns(F.col("formatted"))).withColumn("learnt", learnt_text(F.col("formatted"), F.col("loss")))
    said = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "layout")


def _digest(paths: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()
