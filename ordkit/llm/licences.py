"""Licences named or quoted in documents: passages compared with templates by the Dice coefficient of their word bigrams.

A passage of ``a`` bigrams that shares ``m`` of them with a template of ``b`` scores ``2m / (a + b)``. For a score
of at least ``t``, it must share ``tb / (2 - t)`` bigrams and can't be longer than ``b(2 - t) / t``. Only the places
where so many of a template's bigrams lie within that length are compared, which leaves out nearly all text.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordkit.llm.common import read_table
from ordkit.llm.licence_texts import TEMPLATES
from ordkit.llm.textbytes import LOWER, mix, text_slices, words

#: Cells of the table in which passages of one template are scored at a time.
BLOCK_CELLS = 1 << 20
#: Lower-case letters, digits and all bytes outside ASCII stay; the rest parts words.
PLAIN = np.array([c if chr(c).isalnum() or c > 127 else 32 for c in LOWER], np.uint8)

FOUND = T.ArrayType(T.StructType([
    T.StructField("licence", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]))
FOUND_ARROW = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


class Template(NamedTuple):
    licence: str
    bigrams: np.ndarray  # distinct, sorted
    counts: np.ndarray  # how often the template has each
    size: int


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the next one, and each text's first word (and the end)."""
    hashes, first = words(PLAIN[data], offsets)
    return mix(mix(hashes[:-1, 0]) + hashes[1:, 0]), first


def compile_templates(templates: list[tuple[str, str]]) -> list[Template]:
    """Templates as bigram counts; those of fewer than two words have none and are left out."""
    out = []
    for licence, text in templates:
        for _, data, offsets in text_slices(pa.array([text], pa.string())):
            found, counts = np.unique(_bigrams(data, offsets)[0], return_counts=True)
            if len(found):
                out.append(Template(licence, found, counts, int(counts.sum())))
    return out


def _passages(at: np.ndarray, kind: np.ndarray, owner: np.ndarray, template: Template, least: float) -> Iterator[tuple]:
    """The best passage from each start, if it scores ``least``: (text, score, shared bigrams, first bigram, bigrams).

    ``at`` lists where the template's bigrams occur, ``kind`` which one it is and ``owner`` in which text.
    """
    size = template.size
    shared, longest = ceil(least * size / (2 - least) - 1e-9), floor(size * (2 - least) / least + 1e-9)
    n = len(at) - shared + 1
    if n < 1:
        return
    starts = np.flatnonzero((at[shared - 1 :] - at[:n] < longest) & (owner[shared - 1 :] == owner[:n]))
    if not len(starts):
        return
    # A bigram counts only as often as the template has it: ``spent`` is the place from which a passage has enough of it already.
    order = np.argsort(kind, kind="stable")
    back = np.arange(len(at)) - template.counts[kind[order]]
    known = (back >= 0) & (kind[order][back] == kind[order])
    spent = np.full(len(at), -1)
    spent[order[known]] = at[order[back[known]]]
    ends = np.minimum(np.searchsorted(at, at[starts] + longest), np.searchsorted(owner, owner[starts], "right"))
    width = int((ends - starts).max())
    step = max(1, BLOCK_CELLS // width)
    for low in range(0, len(starts), step):
        start, end = starts[low : low + step, None], ends[low : low + step, None]
        place = start + np.arange(width)
        inside = place < end
        place = np.minimum(place, len(at) - 1)
        common = np.cumsum(inside & (spent[place] < at[start]), 1)
        length = at[place] - at[start] + 1
        scores = np.where(inside, 2 * common / (length + size), 0)
        best = scores.argmax(1)
        for row in np.flatnonzero(scores.max(1) >= least):
            k = best[row]
            yield int(owner[start[row, 0]]), float(scores[row, k]), int(common[row, k]), int(at[start[row, 0]]), int(length[row, k])


def _apart(passages: list[tuple]) -> list[tuple]:
    """The best passages that share no word, in text order: by score, then shared bigrams, then place, then template."""
    taken: list[tuple] = []
    for score, common, first, length, licence in sorted(passages, key=lambda p: (-p[0], -p[1], p[2])):
        k = bisect(taken, (first,))
        if (k == len(taken) or taken[k][0] > first + length) and (not k or taken[k - 1][0] + taken[k - 1][1] <= first):
            insort(taken, (first, length + 1, score, licence))
    return taken


def find_licences(texts: pa.Array, templates: list[Template], least: float) -> list[list[dict]]:
    """The licences of each text."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    if not templates:
        return out
    known = np.unique(np.concatenate([t.bigrams for t in templates]))
    for row, data, offsets in text_slices(texts):
        bigrams, first = _bigrams(data, offsets)
        kind = np.minimum(np.searchsorted(known, bigrams), len(known) - 1)
        at = np.flatnonzero(known[kind] == bigrams)
        owner = np.searchsorted(first, at, "right") - 1
        within = at + 1 < first[owner + 1]  # not across two texts
        at, owner = at[within], owner[within]
        seen = bigrams[at]
        passages: dict[int, list[tuple]] = {}
        for template in templates:
            kind = np.minimum(np.searchsorted(template.bigrams, seen), len(template.bigrams) - 1)
            own = template.bigrams[kind] == seen
            for text, score, common, start, length in _passages(at[own], kind[own], owner[own], template, least):
                passages.setdefault(text, []).append((score, common, start - int(first[text]), length, template.licence))
        for text, found in passages.items():
            out[row + text] = [{"licence": licence, "score": score, "first_word": start, "n_words": n} for start, n, score, licence in _apart(found)]
    return out


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.9, keep_text: bool = True) -> DataFrame:
    """Add ``licences``: the passages of ``text`` that match a template, in text order.

    Each has the ``licence``, the ``score`` (Dice coefficient, at least ``least``), and its place as ``first_word`` (from 0)
    and ``n_words``. Upper and lower case A-Z are equal; white space and ASCII punctuation part words, so comment
    marks and line breaks don't matter. Where passages overlap, the one with the best score stays, then the one
    that shares more bigrams. Whole texts of any length are compared. A null, empty or one-word text has an empty
    list; repeated rows are each answered; a column named ``licences`` is replaced, other columns stay (``text`` only with ``keep_text``).
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    docs = docs.drop("licences")
    kept, compiled = [c for c in docs.columns if keep_text or c != "text"], compile_templates(templates)

    def scan(batches):
        for batch in batches:
            found = pa.array(find_licences(batch.column("text"), compiled, least), FOUND_ARROW)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "licences"])

    return docs.mapInArrow(scan, T.StructType([*docs.select(*kept).schema.fields, T.StructField("licences", FOUND)]))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences named or quoted in each of the ``documents``, as (``doc_id``, ``licences``)."""
    return scan_licences(read_table(spark, root, "documents").select("doc_id", "text"), keep_text=False)
