"""Conversations as token sequences with a loss mask.

Texts and roles are encoded on their own, and the ids that mark turns are put between them, so no text can
ever produce such an id. The loss mask is the running sum of +1 where a learned text begins and -1 where it
ends. Control strings inside texts are escaped reversibly, so that the formatted text can be read back too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, .., so that none is left that could open a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[tiktoken.Encoding, int]:
    """The vocabulary of a rank file, and its first free id; turn starts and ends get that id and the next."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 1


def format_chats(turns: DataFrame, vocabulary: str, learned: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``position`` in the conversation's tokens, ``input_ids`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty. A conversation is its
    turns' tokens in order, each ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. The mask
    is 1 on the texts of the role ``learned``. ``vocabulary`` is the path of a rank file that every machine has.
    The rows come sorted within each partition, which holds whole conversations, so they can be streamed on. Texts
    are encoded before conversations are brought together, and no conversation is held in memory as a whole.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = load_encoder(vocabulary)
        line = np.array(encoder.encode_ordinary("\n"), np.int32)
        for batch in batches:
            ids, masks = [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                segments = [[start], encoder.encode_ordinary(escape(role or "")), line, encoder.encode_ordinary(escape(text or "")), [start + 1], line]
                ends = np.cumsum([len(s) for s in segments])
                change = np.zeros(ends[-1] + 1, np.int8)
                if role == learned:
                    change[ends[2]] += 1
                    change[ends[3]] -= 1
                ids.append(np.concatenate(segments).astype(np.int32))
                masks.append(np.cumsum(change[:-1], dtype=np.int8))
            columns = [batch.column("conv_id"), batch.column("turn")]
            ends = pa.array(np.cumsum([0] + [len(i) for i in ids]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*x, x[0][:0]]) if x else np.zeros(0, t))) for x, t in ((ids, np.int32), (masks, np.int8))]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["conv_id", "turn", "input_ids", "loss_mask"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, position = object(), 0
        for batch in batches:
            positions = []
            for key, ids in zip(batch.column("conv_id").to_pylist(), batch.column("input_ids")):
                if key != conversation:
                    conversation, position = key, 0
                positions.append(position)
                position += len(ids)
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(positions, pa.int64()), batch.column("input_ids"), batch.column("loss_mask")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "position", "input_ids", "loss_mask"])

    columns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    encoded = columns.mapInArrow(encode, "conv_id long, turn long, input_ids array<int>, loss_mask array<tinyint>")
    together = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "input_ids")
    return together.mapInArrow(place, "conv_id long, turn long, position long, input_ids array<int>, loss_mask array<tinyint>")


def read_turn(encoder: tiktoken.Encoding, start: int, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask, and length of the formatted text, from one turn's tokens."""
    content = encoder.decode_bytes(ids[1:-2].tolist()).decode("utf-8")
    role, _, text = content.partition("\n")
    learned = encoder.decode_bytes(ids[mask == 1].tolist()).decode("utf-8")
    return unescape(role), unescape(text), unescape(learned), len(START) + len(content) + len(END) + 1


def digest_chats(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read the output of ``format_chats`` back into a row per conversation: sizes, and SHA-256 of turns and learned texts.

    ``turns_sha256`` is over each turn's role, line break, text and line break; ``loss_sha256`` over the learned texts.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = load_encoder(vocabulary)
        names = [c.split()[0] for c in schema.split(", ")]
        types = [pa.string() if c.endswith("string") else pa.int64() for c in schema.split(", ")]
        now, done = None, []

        def flush():
            rows = [(c, n, a.hexdigest(), m, b.hexdigest(), f) for c, n, a, m, b, f in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for key, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("input_ids"), batch.column("loss_mask")):
                if now is None or now[0] != key:
                    if now:
                        done.append(now)
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, length = read_turn(encoder, start, ids.values.to_numpy(), mask.values.to_numpy())
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += length
            if done:
                yield flush()
        if now:
            done.append(now)
            yield flush()

    return formatted.mapInArrow(digest, schema)


def chat_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format conversations and read them back; the vocabulary defaults to the byte-level one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digest_chats(format_chats(turns, vocabulary), vocabulary)
