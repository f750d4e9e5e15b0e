"""Format conversations as training texts of limited length, and read them back.

Every turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Long conversations are laid out
over several windows that begin and end with whole turns. Running sums of the turns' tokens tell how many fit. Each
window starts with the conversation's system turn and a few turns that the window before it has too; the loss mask leaves
those out, so every assistant text is learned once.

The windows of a conversation are built while its turns stream by, so a task holds one window at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from murmur.llm.samples import rows_to_batch
from murmur.llm.vocab import library_encoder

BEGIN, END = "<|im_start|>", "<|im_end|>"
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 512

WINDOW = "window long, text string, n_tokens long, repeated int, loss array<struct<start: int, end: int>>"
READ = "window long, turns array<struct<role: string, text: string>>, targets array<string>, n_chars long"


def escape(text: str) -> str:
    """Put a backslash into everything that looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on a line of its own, so its line breaks are escaped too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


class Turn(NamedTuple):
    role: str
    piece: str  # as formatted
    text_at: int  # where its text begins in the piece
    tokens: int

    def loss(self, start: int) -> dict[str, int]:
        return {"start": start + self.text_at, "end": start + len(self.piece) - len(END) - 1}


class Windows:
    """Lays out one conversation whose turns arrive one by one."""

    def __init__(self, budget: int, history: int) -> None:
        self.budget, self.history = budget, history
        self.number = 0
        self.system: Turn | None = None
        self.held: list[Turn] = []  # turns of the open window, without the system turn
        self.sums = [0]  # tokens before each of them, and of all
        self.old = 0  # how many of them the window before has

    def add(self, turn: Turn) -> list[tuple]:
        """Take the next turn; returns the window that it closes, if any."""
        if turn.role == "system" and not self.number and not self.held and not self.system:
            self.system = turn
            return []
        room = self.budget - turn.tokens - (self.system.tokens if self.system else 0)
        closed = []
        if self.sums[-1] > room:
            if len(self.held) > self.old:
                closed.append(self.close())
            first = bisect_left(self.sums, self.sums[-1] - max(0, min(room, self.history)))
            self.held, self.old = self.held[first:], len(self.held) - first
            self.sums = [total - self.sums[first] for total in self.sums[first:]]
        self.held.append(turn)
        self.sums.append(self.sums[-1] + turn.tokens)
        return closed

    def close(self) -> tuple:
        """The open window as a row."""
        turns = [self.system] * bool(self.system) + self.held
        repeated = self.old + (self.system is not None and self.number > 0)
        at, loss = 0, []
        for place, turn in enumerate(turns):
            if place >= repeated and turn.role == "assistant":
                loss.append(turn.loss(at))
            at += len(turn.piece)
        self.number += 1
        return self.number - 1, "".join(t.piece for t in turns), sum(t.tokens for t in turns), repeated, loss

    def end(self) -> list[tuple]:
        new = len(self.held) > self.old or (self.system and not self.number)
        return [self.close()] if new else []


def format_conversations(
    turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS
) -> DataFrame:
    """Lay out conversations (conv_id, turn, role, text) in windows of at most ``budget`` tokens.

    One row per window: conv_id, window (from 0), text, n_tokens, repeated (how many of its first turns an earlier
    window has), loss (start and end of the texts to learn from, in characters). A window repeats at most ``history``
    tokens besides the system turn, which counts as such only in first place. A turn that does not fit beside the
    system turn gets a window of its own, which then exceeds the budget: no text is cut or left out.

    Turns are taken in order of turn (nulls first), then role and text; repeated rows stay. Null roles and texts count as
    empty, and rows without a conv_id form one conversation. Other columns are not read; an empty table gives no rows.
    """

    def mark(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        encoder, rows = library_encoder(tokenizer), []
        for role, text in zip(roles, texts):
            head = f"{BEGIN}{escape_role(role)}\n"
            piece = f"{head}{escape(text)}{END}\n"
            rows.append((role, piece, len(head), len(encoder(piece)) // 4))
        return pd.DataFrame(rows, columns=Turn._fields)

    marked = F.pandas_udf(mark, "role string, piece string, text_at int, tokens int")
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    pieces = turns.select("conv_id", F.col("turn").cast("long"), marked(*words).alias("marked"))
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "marked.role", "marked.piece")
    result = StructType([turns.schema["conv_id"], *StructType.fromDDL(WINDOW).fields])
    schema = to_arrow_schema(result)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, Windows(budget, history)
        for batch in batches:
            rows: list[tuple] = []
            for conv, marked in zip(batch["conv_id"].to_pylist(), batch["marked"].to_pylist()):
                if (conv,) != current:
                    rows += [(*(current or ()), *row) for row in windows.end()]
                    current, windows = (conv,), Windows(budget, history)
                rows += [(conv, *row) for row in windows.add(Turn(**marked))]
            yield rows_to_batch(rows, schema)
        yield rows_to_batch([(*(current or ()), *row) for row in windows.end()], schema)

    return ordered.select("conv_id", "marked").mapInArrow(lay_out, result)


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read windows back: conv_id, window, turns (role and text of those no earlier window has), targets, n_chars.

    targets are the texts under the loss mask, n_chars is the length of the formatted text.
    """
    result = StructType([windows.schema["conv_id"], *StructType.fromDDL(READ).fields])
    schema = to_arrow_schema(result)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, window, text, repeated, loss in zip(*(column.to_pylist() for column in batch.columns)):
                turns = []
                for piece in text.split(f"{END}\n")[repeated:-1]:
                    role, said = piece[len(BEGIN) :].split("\n", 1)
                    turns.append({"role": unescape_role(role), "text": unescape(said)})
                targets = [unescape(text[span["start"] : span["end"]]) for span in loss]
                rows.append((conv, window, turns, targets, len(text)))
            yield rows_to_batch(rows, schema)

    return windows.select("conv_id", "window", "text", "repeated", "loss").mapInArrow(read, result)
