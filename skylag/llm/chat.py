"""Conversations as token ids for supervised training.

Role and text of a turn are encoded apart and joined by reserved ids outside the
tokenizer's vocabulary, so that no text can imitate a turn. Control strings of common
templates that occur in a text are escaped reversibly for readers of the plain form. The
loss mask is a prefix sum over the places where an assistant's text begins and ends.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.token_store import encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of others that models may know.
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_HEADS = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPE = re.compile(_HEADS)
_PLAIN = re.compile(rf"({_HEADS})\\")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string in ``text``.

    Control strings that have some already get one more, which makes it reversible.
    """
    return _ESCAPE.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _PLAIN.sub(r"\1", text)


@lru_cache(maxsize=2)
def reserved(path: str) -> tuple[int, int, int]:
    """Ids of the turn, text and end marks: the first three after the vocabulary."""
    size = encoder(path).tool.get_vocab_size()
    return size, size + 1, size + 2


def tokens(role: Column, text: Column, path: str, learned: str = "assistant") -> Column:
    """Struct of ``ids`` and ``loss_mask`` (0 or 1 for each) of one turn.

    The mask is set on the text of the ``learned`` role. Null roles and texts are empty.
    """

    @F.arrow_udf("struct<ids:array<int>,loss_mask:array<tinyint>>")
    def assembled(roles: pa.Array, texts: pa.Array) -> pa.Array:
        tool, (turn, begin, end) = encoder(path), reserved(path)
        names = [x or "" for x in roles.to_pylist()]
        parts = tool.encode(pa.array([escape(x or "") for x in (*names, *texts.to_pylist())], pa.string()))
        ids, masks = [], []
        for name, first, second in zip(names, parts, parts[len(names):]):
            row = np.concatenate([[turn], first, [begin], second, [end]]).astype(np.int32)
            steps = np.zeros(len(row) + 1, np.int8)
            if name == learned:
                steps[len(first) + 2] += 1
                steps[len(first) + 2 + len(second)] -= 1
            ids.append(row)
            masks.append(np.cumsum(steps[:-1], dtype=np.int8))
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        joined = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((ids, np.int32), (masks, np.int8))]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, x) for x in joined], ["ids", "loss_mask"])

    return assembled(role, text)


def formatted(turns: DataFrame, path: str) -> DataFrame:
    """One row per turn: conv_id, first_token (its place in the conversation), ids, loss_mask.

    Turns stand in the order of ``turn``, null first, then of role and text; repeated rows
    are kept. Rows of one conversation in that order make up its whole token sequence, so
    that no conversation has to fit in one row.
    """
    rows = turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("rank"), tokens(F.col("role"), F.col("text"), path).alias("made"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("conv_id", F.coalesce(F.sum(F.size("made.ids")).over(before), F.lit(0)).alias("first_token"), "made.*")


def digests(stored: DataFrame, path: str) -> DataFrame:
    """Each conversation as read back from its tokens: conv_id, n_turns, turns_sha256 (of
    role, line feed, text, line feed for each turn), loss_chars and loss_sha256 (of the text
    under the mask), formatted_chars (of the plain form with marks and escapes).

    Turns pass one after another, so the length of a conversation does not matter.
    """
    rows = stored.repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches):
        tool, (turn, begin, end) = encoder(path).tool, reserved(path)
        text_of = lambda ids: tool.decode(ids.tolist(), skip_special_tokens=False)
        marks = len(TURN) + len(TEXT) + len(END)
        current, state = None, None
        for batch in batches:
            done = []
            for conv, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("ids"), batch.column("loss_mask")):
                if state is None or conv != current:
                    done += [(current, *state)] if state else []
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                cut = int(np.flatnonzero(ids == begin)[0])
                if ids[0] != turn or ids[-1] != end:
                    raise ValueError(f"conversation {conv} has a turn without its marks")
                role, text, learned = text_of(ids[1:cut]), text_of(ids[cut + 1: -1]), unescape(text_of(ids[mask == 1]))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += marks + len(role) + len(text)
            yield packed(done)
        if state:
            yield packed([(current, *state)])

    def packed(done):
        columns = list(zip(*done)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([x.hexdigest() if kind == pa.string() else x for x in column], kind) for column, kind in zip(columns, kinds)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return rows.mapInArrow(read, schema)
