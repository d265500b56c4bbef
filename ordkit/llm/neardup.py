"""Near-duplicate documents: a join of MinHash signatures on their coordinates.

Each set of word shingles becomes a signature of ``COORDINATES`` numbers; two sets agree in about as
many of them as their Jaccard similarity says. Documents are posted under each pair of coordinate and
value. A pair of documents to be linked agrees in at least ``m`` places (``least_matches``), so it shares
one of the ``COORDINATES - m + 1`` rarest pairs of either side: only that prefix is joined, and documents
that share fewer than ``m`` pairs with anybody are skipped at once.

Documents under one pair meet through one of them, the leader, instead of each other. A leader's group
is compared in blocks of bounded size, where a document is skipped once its links can't change the
components. Links are confirmed on the full shingle sets. Equal sets count as one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import join_by_share, materialise, read_table
from ordkit.llm.components import components
from ordkit.llm.textbytes import LOWER, mix, text_slices, words

COORDINATES = 32
#: The largest share of pairs exactly at the similarity limit whose signatures may agree in too few places.
MISSED = 1e-6
#: Shingles in one block of a leader's group, about.
BLOCK_SHINGLES = 400_000


def least_matches(percent: int) -> int:
    """In how many places the signatures of two sets with this similarity agree, but for ``MISSED`` of such pairs; 1 at least.

    Below a similarity of about 35 %, more pairs than that agree in no place at all.
    """
    p, missed = percent / 100, 0.0
    for places in range(COORDINATES):
        missed += comb(COORDINATES, places) * p**places * (1 - p) ** (COORDINATES - places)
        if missed > MISSED:
            return max(places, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words, A-Z taken as a-z; of all words if there are fewer."""
    for _, data, offsets in text_slices(texts):
        hashes, first = words(LOWER[data], offsets)
        hashes = hashes[:, 0]
        rolled = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            rolled = mix(rolled + hashes[k : k + len(rolled)])
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            else:
                short = np.full(min(1, b - a), b - a, np.uint64)
                for word in hashes[a:b]:
                    short = mix(short + word)
                yield short


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of the set; equal sets have equal keys."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _signature(shingles: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """The smallest 32 bits that each salted hash function gives to any shingle."""
    least = np.full(len(salts), np.iinfo(np.uint32).max, np.uint32)
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        if len(part):
            least = np.minimum(least, ((part[:, None] * salts) >> np.uint64(32)).astype(np.uint32).min(0))
    return least.view(np.int32)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    salts = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
            signatures.append(_signature(shingles, salts) if len(shingles) else salts[:0].astype(np.int32))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in signatures])]).astype(np.int32)
        values = pa.array(np.concatenate([*signatures, np.zeros(0, np.int32)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_doc"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values)],
            ["_doc", "n_shingles", "_set", "_signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), width))
        keys = pa.array([set_key(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([keys, pa.array([s.tobytes() for s in sets], pa.binary())], ["_set", "_shingles"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among ``sets`` that connect all that similarity of at least ``percent`` % connects; not every link.

    The first set is compared with all others. Of those not yet connected to it, each is compared with all;
    one whose own shingles (found in no other set) leave too few for a link is skipped.
    """
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.add.reduceat(held[codes] > 1, starts, dtype=np.int64)
    group, out = np.arange(len(sets)), []
    for x in range(len(sets)):
        if (x and group[x] == group[0]) or 100 * shared[x] < percent * size[x]:
            continue
        own = np.zeros(len(held), bool)
        own[codes[starts[x] : starts[x] + size[x]]] = True
        both = np.add.reduceat(own[codes], starts, dtype=np.int64)
        for y in np.flatnonzero(100 * both >= percent * (size + size[x] - both)):
            if group[x] != group[y]:
                out.append((x, int(y)))
                group[group == group[y]] = group[x]
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, matches: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` %; ``component_id`` is the smallest id that links reach, and ``kept`` marks the rows that have it.
    Texts without words, or null, have no shingles and no links. Rows may share an id or have none: a null id
    is never the smallest beside others, and of rows with the smallest id all are kept. Signatures must agree in
    ``matches`` places; by default, as many as miss one in a million pairs at the limit.
    """
    matches = least_matches(percent) if matches is None else matches
    schema = "_doc long, n_shingles long, _set long, _signature array<int>"
    rows = docs.select(F.col("doc_id").alias("_doc"), "text")
    sketches = materialise(rows.mapInArrow(lambda b: _sketches(b, width), schema))
    groups = materialise(sketches.where("n_shingles > 0").groupBy("_set").agg(
        F.min("_doc").alias("_rep"), F.first("_signature").alias("_signature"), F.first("n_shingles").alias("_n"),
        F.count("*").alias("_copies")))

    # Two different sets that are linked have a similarity of n / (n + 1) at most, n being the smaller one's size.
    postings = groups.where(F.col("_n") * (100 - percent) >= percent).select(
        "_set", F.posexplode("_signature").alias("_at", "_value"))
    common = materialise(postings.groupBy("_at", "_value").agg(F.count("*").alias("_df")).where("_df > 1"))
    entry = F.struct("_df", "_at", "_value")
    ranked = join_by_share(postings, common, ["_at", "_value"], "_df").groupBy("_set").agg(F.sort_array(F.collect_list(entry)).alias("_all"))
    shared = F.size("_all")
    prefix = F.slice("_all", F.lit(1), shared - matches + 1)
    central = F.aggregate("_all", F.lit(0).cast("long"), lambda total, e: total + e["_df"])
    posted = materialise(
        ranked.where(shared >= matches).select("_set", central.alias("_central"), F.explode_outer(prefix).alias("_e"))
        .select("_set", "_central", "_e._at", "_e._value"))
    leaders = posted.groupBy("_at", "_value").agg(F.max_by("_set", F.struct("_central", "_set")).alias("_leader"), F.count("*").alias("_c"))
    leaders = materialise(leaders.where("_c > 1"))
    members = join_by_share(posted, leaders, ["_at", "_value"], "_c").select("_leader", "_set").distinct()
    members = materialise(members.join(groups.select("_set", "_rep", "_n"), "_set"))

    # Groups of more than one block meet block by block, two at a time.
    blocks = materialise(members.groupBy("_leader").agg(
        F.ceil(F.sum("_n") / BLOCK_SHINGLES).cast("int").alias("_blocks"), F.count("*").alias("_members")))
    own = F.pmod(F.xxhash64("_set"), F.col("_blocks")).cast("int")
    other = F.explode_outer(F.sequence(F.lit(0), F.col("_blocks") - 1))
    meetings = (
        join_by_share(members, blocks, ["_leader"], "_members").select("_leader", "_set", "_blocks", own.alias("_own"), other.alias("_other"))
        .where("_blocks = 1 or _own != _other")
        .select("_set", "_leader", F.least("_own", "_other").alias("_x"), F.greatest("_own", "_other").alias("_y"))
    )
    wanted = members.select(F.col("_rep").alias("_wanted")).distinct()
    texts = rows.join(wanted, F.col("_doc").eqNullSafe(F.col("_wanted")), "left_semi")
    sets = texts.mapInArrow(lambda b: _sets(b, width), "_set long, _shingles binary")
    sets = sets.groupBy("_set").agg(F.first("_shingles").alias("_shingles"))

    def links(block: pd.DataFrame) -> pd.DataFrame:
        block = block.assign(_first=block["_set"] != block["_leader"]).sort_values(["_first", "_set"])
        ids = block["_set"].to_numpy()
        found = linked_pairs([np.frombuffer(s, np.uint64) for s in block["_shingles"]], percent)
        return pd.DataFrame([(ids[x], ids[y]) for x, y in found], columns=["a", "b"], dtype="int64")

    edges = meetings.join(sets, "_set").groupBy("_leader", "_x", "_y").applyInPandas(links, "a long, b long")
    found = components(edges)
    linked = materialise(found.join(groups.select(F.col("_set").alias("node"), "_rep"), "node"))
    smallest = linked.groupBy("component").agg(F.min("_rep").alias("_least"))
    classes = linked.join(smallest, "component").select(F.col("node").alias("_set"), "_least")
    classes = groups.select("_set", "_rep", "_copies").join(classes, "_set", "left")
    classes = materialise(classes.select("_set", "_copies", F.coalesce("_least", "_rep").alias("_least")))
    placed = join_by_share(sketches.where("n_shingles > 0").select("_doc", "n_shingles", "_set"), classes, ["_set"], "_copies")
    wordless = sketches.where("n_shingles = 0").select("_doc", "n_shingles", F.col("_doc").alias("_least"))
    found = placed.select("_doc", "n_shingles", "_least").unionByName(wordless).toDF("doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)
