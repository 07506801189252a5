"""Chat conversations as training text with a loss mask.

A template says for each role how its turns open, whether the model learns to
write them, and which roles may speak before. That last part is a finite-state
machine whose state is the role that spoke last. Every turn becomes segments, each
with a loss flag: only what an assistant says counts. Control strings inside a
text are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: State before the first turn.
START = "start"
#: Ends each turn.
CLOSING = "</turn>\n"
#: Opens a turn of a role that the template doesn't name; the role and a colon follow.
OTHER = "### Role "


@dataclass(frozen=True)
class Role:
    opening: str
    after: tuple[str, ...]
    loss: bool = False


TEMPLATE = {
    "system": Role("### System: ", after=(START,)),
    "user": Role("### User: ", after=(START, "system", "assistant")),
    "assistant": Role("### Assistant: ", after=("user",), loss=True),
}


def escaped(text: Column, colons: bool = False) -> Column:
    """A text in which no turn can open or close: a backslash parts ``##`` and ``</`` and doubles itself."""
    return F.regexp_replace(text, r"\\|(?<=#)#|(?<=<)/" + ("|:" if colons else ""), r"\\$0")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def format_turns(turns: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Per turn: ``conv_id``, ``turn``, ``segments`` (``text``, ``loss``) and ``in_order``.

    The segments of a conversation's turns, joined by turn, are its training
    text. ``in_order`` tells whether the role may speak after the one before. Turns out
    of order are formatted too, so a user of the table can drop or mend their
    conversation. Turns with equal numbers follow each other by role and text; a
    turn without a number comes first. Null texts and roles are empty; roles that the
    template doesn't name are out of order. Rows of one conversation stay
    together and in order. An empty table stays empty; further columns aren't read.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role, text).withColumn("before", F.lag("role", 1, START).over(by_turn))
    opening, loss, in_order = F.concat(F.lit(OTHER), escaped(F.col("role"), colons=True), F.lit(": ")), F.lit(False), F.lit(False)
    for name, part in template.items():
        own = F.col("role") == name
        opening = F.when(own, part.opening).otherwise(opening)
        loss = F.when(own, part.loss).otherwise(loss)
        in_order = F.when(own, F.col("before").isin(*part.after)).otherwise(in_order)

    def segment(content: Column, counts: Column) -> Column:
        return F.struct(content.alias("text"), counts.alias("loss"))

    no = F.lit(False)
    segments = F.array(segment(opening, no), segment(escaped(F.col("text")), loss), segment(F.lit(CLOSING), no))
    return rows.select("conv_id", "turn", segments.alias("segments"), in_order.alias("in_order"))


def read_turns(formatted: str, template: dict[str, Role] = TEMPLATE) -> Iterator[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    openings = {part.opening: name for name, part in template.items()}
    known = re.compile("|".join(map(re.escape, openings)))
    other = re.compile(re.escape(OTHER) + r"((?:\\.|[^\\:])*): ", re.DOTALL)
    at = 0
    while at < len(formatted):
        opening = known.match(formatted, at) or other.match(formatted, at)
        if opening is None:
            raise ValueError(f"no turn opens at character {at}")
        end = formatted.index(CLOSING, opening.end())
        yield openings.get(opening[0]) or unescaped(opening[1]), unescaped(formatted[opening.end() : end])
        at = end + len(CLOSING)


class _Digest:
    """What is read back of one conversation, turn by turn; its texts aren't kept."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss, self.chars = conv_id, 0, 0, 0
        self.said, self.learned, self.in_order = sha256(), sha256(), True

    def add(self, segments: list[dict], in_order: bool, template: dict[str, Role]) -> None:
        formatted = "".join(s["text"] for s in segments)
        for role, text in read_turns(formatted, template):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        learned = unescaped("".join(s["text"] for s in segments if s["loss"]))
        self.learned.update(learned.encode())
        self.loss += len(learned)
        self.chars += len(formatted)
        self.in_order &= in_order

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss, self.learned.hexdigest(), self.chars, self.in_order


def conversation_digests(turns: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Format all turns, read the output back, and return one row per conversation.

    ``n_turns``; ``turns_sha256`` of role, line break, text and line break per
    turn; ``loss_chars`` and ``loss_sha256`` of the text under the loss mask;
    ``formatted_chars``; ``in_order``, whether every turn was. A conversation passes by turn
    after turn, so a very long one takes time but no more memory.
    """
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    layout = pa.schema(zip(fields, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()], strict=True))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = None
        for batch in batches:
            done = []
            for conv_id, segments, in_order in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_one is None or conv_id != open_one.conv_id:
                    if open_one is not None:
                        done.append(open_one.row())
                    open_one = _Digest(conv_id)
                open_one.add(segments, in_order, template)
            yield pa.RecordBatch.from_pylist([dict(zip(fields, row, strict=True)) for row in done], layout)
        if open_one is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(fields, open_one.row(), strict=True))], layout)

    formatted = format_turns(turns, template).select(F.col("conv_id").cast("long"), "segments", "in_order")
    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )
