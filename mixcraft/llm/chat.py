"""Chat conversations as training text, with a loss flag for every piece.

A template states how each role's turn is opened and closed, which roles are
learned from, and which role may follow which. Control strings that occur in a
turn's own text are escaped, so that no text can open or close a turn, and the
formatted string can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``roles``: role -> (opening, closing, is its text learned); ``follows``: state -> roles that may come next.

    Every control string starts with ``[`` or ``<`` and a turn of a role that
    the template doesn't know is written as ``[TURN role] text [/TURN]``.
    """

    roles: dict[str, tuple[str, str, bool]] = field(default_factory=lambda: {
        "system": ("[SYS] ", " [/SYS]", False),
        "user": ("[INST] ", " [/INST]", False),
        "assistant": ("[ANS] ", "</s>", True),
    })
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> str:
        marks = {m.strip() for opening, closing, _ in self.roles.values() for m in (opening, closing)}
        return "|".join(re.escape(m[1:]) for m in sorted(marks | {"[TURN", "[/TURN]"}))

    def escape(self, text: Column) -> Column:
        """``~`` becomes ``~t``, and the first sign of a control string ``~b`` or ``~l``."""
        text = F.replace(text, F.lit("~"), F.lit("~t"))
        text = F.regexp_replace(text, rf"\[(?={self.controls()})", "~b")
        return F.regexp_replace(text, rf"<(?={self.controls()})", "~l")

    def unescape(self, text: Column) -> Column:
        for code, sign in (("~b", "["), ("~l", "<"), ("~c", "]"), ("~t", "~")):
            text = F.replace(text, F.lit(code), F.lit(sign))
        return text


def _pick(role: Column, options: dict[str, object], other: Column) -> Column:
    """The option of a role, by a chain of conditions."""
    for name, value in options.items():
        other = F.when(role == name, value if isinstance(value, Column) else F.lit(value)).otherwise(other)
    return other


def formatted(rows: DataFrame, template: Template = Template(), conversation: str = "conv_id", turn: str = "turn",
              role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, ``segments``, ``valid`` and ``bad_turn``.

    ``segments`` is an array of (text, loss) whose texts in a row are the
    formatted conversation. Turns go by ``turn`` (nulls first), ties by role and
    text; repeated rows are repeated turns; null roles and texts count as empty.
    A finite-state machine over the roles finds ``bad_turn``, the place (from 0)
    of the first turn that may not follow the one before, else null; ``valid``
    says that there is none. All conversations are formatted, valid or not.
    """
    turns = (rows.select(F.col(conversation).alias("_conv"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_turn"))
        .groupBy("_conv").agg(F.array_sort(F.collect_list("_turn")).alias("_turns")))

    def pieces(t: Column) -> Column:
        name = F.replace(template.escape(t["role"]), F.lit("]"), F.lit("~c"))
        opening = _pick(t["role"], {r: v[0] for r, v in template.roles.items()},
                        F.concat(F.lit("[TURN "), name, F.lit("] ")))
        closing = _pick(t["role"], {r: v[1] for r, v in template.roles.items()}, F.lit(" [/TURN]"))
        learned = t["role"].isin([r for r, v in template.roles.items() if v[2]])
        return F.array(*[F.struct(a.alias("text"), b.alias("loss")) for a, b in (
            (opening, F.lit(False)), (template.escape(t["text"]), learned), (closing, F.lit(False)))])

    def step(state: Column, t: Column) -> Column:
        allowed = _pick(state["role"], {s: t["role"].isin(list(n)) for s, n in template.follows.items()}, F.lit(False))
        return F.struct(t["role"].alias("role"), (state["place"] + 1).alias("place"),
                        F.when(state["bad"].isNull() & ~allowed, state["place"]).otherwise(state["bad"]).alias("bad"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("bad"))
    return (turns.select(F.col("_conv").alias(conversation), F.flatten(F.transform("_turns", pieces)).alias("segments"),
                         F.aggregate("_turns", start, step)["bad"].alias("bad_turn"))
            .withColumn("valid", F.col("bad_turn").isNull()))


def whole_text(segments: str | Column = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column = "segments", template: Template = Template()) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """Parse a formatted conversation into an array of (role, text)."""
    forms = {r: (re.escape(o), re.escape(c)) for r, (o, c, _) in template.roles.items()}
    other = (r"\[TURN [^\]]*\] ", r" \[/TURN\]")
    turn = "(?s)" + "|".join(f"{o}.*?{c}" for o, c in [*forms.values(), other])

    def parts(t: Column) -> Column:
        def form(role: Column, o: str, c: str) -> Column:
            return F.struct(role.alias("role"), template.unescape(F.regexp_extract(t, f"(?s)^{o}(.*){c}$", 1)).alias("text"))

        found = form(template.unescape(F.regexp_extract(t, r"^\[TURN ([^\]]*)\]", 1)), *other)
        for role, (o, c) in forms.items():
            found = F.when(F.startswith(t, F.lit(template.roles[role][0])), form(F.lit(role), o, c)).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(text, F.lit(turn), F.lit(0)), parts)


def conversation_digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations, read them back, and reduce turns and learned text to counts and digests."""
    read = formatted(rows, template).select("conv_id", "valid", whole_text().alias("text"),
                                            learned_text(template=template).alias("learned"))
    turns = read.withColumn("turns", read_turns(F.col("text"), template))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("text").cast("long").alias("formatted_chars"), "valid")
