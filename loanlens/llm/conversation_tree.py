"""Chat conversations as prefix trees of tokens.

Conversations that share their first turns share the tokens of these turns.
The tokens of a tree are laid out depth first, each turn once. A turn carries
the position of its first token within its conversation and the token
intervals of its ancestors, which are all that its tokens may attend to.

A turn is written as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. A backslash marks control strings inside
texts, so that the format can be read back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import task_count

START, END = "<|im_start|>", "<|im_end|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A power of two, so that runs of spaces are cut where tokens of several spaces end.
LONGEST_SPACE = 1 << 16
PACK_SCHEMA = """
    tokens array<int>,
    turns array<struct<begin: int, end: int, position: int, loss_begin: int, loss_end: int,
                       ancestors: array<struct<begin: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>
"""


def escape(text: str, line_breaks: bool = False) -> str:
    """Marks backslashes and control strings (and line breaks, in a role)."""
    text = text.replace("\\", "\\\\").replace("<|", "<\\|")
    return text.replace("\n", "\\n") if line_breaks else text


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|n])", lambda m: "\n" if m[1] == "n" else m[1], text)


def chat_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a ``.tiktoken`` file with the two turn marks as tokens of their own."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    free = max(ranks.values()) + 2  # the first free id is the end of text by custom
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={START: free, END: free + 1})


def encodable_parts(text: str) -> list[str]:
    """``text`` in parts without white space of more than ``LONGEST_SPACE`` characters, on which the tokeniser would fail."""
    if len(text) <= LONGEST_SPACE:
        return [text] if text else []
    runs = (found.span() for found in re.finditer(r"\s+", text))
    cuts = [0, *(at for start, end in runs for at in range(start + LONGEST_SPACE, end, LONGEST_SPACE)), len(text)]
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b]


def _turn_tokens(encoding: tiktoken.Encoding, role: str, text: str) -> tuple[list[int], int, int]:
    """Tokens of a turn, and where those of its text begin and end."""
    start, end = (encoding.encode_single_token(mark) for mark in (START, END))
    head = [start, *encoding.encode_ordinary(escape(role, True) + "\n")]
    body = [token for part in encodable_parts(escape(text)) for token in encoding.encode_ordinary(part)]
    return [*head, *body, end, *encoding.encode_ordinary("\n")], len(head), len(head) + len(body)


class _Pack:
    """One row of the result while it is filled."""

    def __init__(self):
        self.tokens, self.turns, self.conversations = [], [], []

    def add(self, tokens: list[int], loss: tuple[int, int] | None, parent: int | None) -> int:
        begin, ancestors, position = len(self.tokens), [], 0
        if parent is not None:
            above = self.turns[parent]
            position = above["position"] + above["end"] - above["begin"]
            ancestors = [dict(x) for x in above["ancestors"]]
            if ancestors and ancestors[-1]["end"] == above["begin"]:
                ancestors[-1]["end"] = above["end"]
            else:
                ancestors.append({"begin": above["begin"], "end": above["end"]})
        self.tokens += tokens
        loss_begin, loss_end = (begin + x for x in loss) if loss else (begin, begin)
        self.turns.append(
            {"begin": begin, "end": len(self.tokens), "position": position, "loss_begin": loss_begin, "loss_end": loss_end, "ancestors": ancestors}
        )
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"tokens": self.tokens, "turns": self.turns, "conversations": self.conversations}


def pack_conversations(conversations: DataFrame, rank_file: str, pack_tokens: int = 65_536, pack_conversations: int = 2_048) -> DataFrame:
    """Packs of shared-prefix conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken in order of ``turn``, those without a number first (equal ones by role and text, all
    kept); null roles and texts count as empty; rows without a ``conv_id`` form one
    conversation. The loss covers the texts of the role ``assistant``.
    ``tokens`` holds each shared turn once, ``turns`` its place, position and
    ancestor intervals, and ``conversations`` the last turn of each one.

    The conversations are sorted by their turns over all tasks. A pack ends
    after ``pack_tokens`` tokens or ``pack_conversations`` conversations; the next one repeats
    the turns above it. So a first turn that most conversations share, or
    thousands of equal ones, spread over many packs and tasks.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    size = whole.select(F.col("conv_id").cast("long"), "turns", digests.alias("path"))
    total = conversations.agg(F.sum(F.length("text"))).first()[0] or 0
    ordered = size.repartitionByRange(task_count(conversations.sparkSession, total, 8 << 20), "path", F.xxhash64("conv_id"))
    ordered = ordered.sortWithinPartitions("path", "conv_id")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, now, above = chat_encoding(rank_file), _Pack(), []  # above: digest and place of each turn of the last path
        for frame in frames:
            for conv_id, turns, path in zip(frame["conv_id"], frame["turns"], frame["path"], strict=True):
                if len(now.tokens) >= pack_tokens or len(now.conversations) >= pack_conversations:
                    yield pd.DataFrame([now.row()])
                    now, above = _Pack(), []
                shared = 0
                while shared < min(len(above), len(path)) and above[shared][0] == path[shared]:
                    shared += 1
                del above[shared:]
                for digest, one in zip(path[shared:], turns[shared:], strict=True):
                    tokens, first, last = _turn_tokens(encoding, one["role"], one["text"])
                    trained = (first, last) if one["role"] == "assistant" else None
                    above.append((digest, now.add(tokens, trained, above[-1][1] if above else None)))
                now.conversations.append({"conv_id": None if pd.isna(conv_id) else int(conv_id), "last_turn": above[-1][1]})
        if now.conversations:
            yield pd.DataFrame([now.row()])

    return ordered.mapInPandas(pack, PACK_SCHEMA)


def read_conversations(packs: DataFrame, rank_file: str, summarise: Callable[[list[tuple[str, str]], str, str], dict], schema: str) -> DataFrame:
    """Reads every conversation back from its tokens alone.

    ``summarise`` gets the turns (role and text), the text under the loss mask and the formatted
    conversation, and returns the columns of ``schema`` that follow ``conv_id``.
    """
    shape = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = chat_encoding(rank_file)
        for frame in frames:
            for tokens, turns, conversations in zip(frame["tokens"], frame["turns"], frame["conversations"], strict=True):
                rows, last, columns = [], None, {}
                for one in conversations:
                    if one["last_turn"] != last:  # equal conversations follow each other
                        last = one["last_turn"]
                        spans = [(x["begin"], x["end"]) for x in turns[last]["ancestors"]] + [(turns[last]["begin"], turns[last]["end"])]
                        formatted = encoding.decode([int(t) for a, b in spans for t in tokens[a:b]])
                        own = [x for x in turns[: last + 1] if x["loss_end"] > x["loss_begin"] and any(a <= x["begin"] < b for a, b in spans)]
                        loss = "".join(unescape(encoding.decode(tokens[x["loss_begin"] : x["loss_end"]].tolist())) for x in own)
                        said = [(unescape(role), unescape(text)) for role, text in shape.findall(formatted)]
                        columns = summarise(said, loss, formatted)
                    rows.append({"conv_id": one["conv_id"], **columns})
                yield pd.DataFrame(rows)

    return packs.mapInPandas(read, f"conv_id long, {schema}")


def digests(turns: list[tuple[str, str]], loss: str, formatted: str) -> dict:
    """Lengths and SHA-256 digests of a conversation and of its text under the loss mask."""
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return {
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
        "loss_chars": len(loss),
        "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
        "formatted_chars": len(formatted),
    }


DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
