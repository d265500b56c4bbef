"""Incremental removal of lines that many documents repeat, which can be undone document by document.

A ``LineIndex`` is a folder of three tables. ``references`` tells which document holds which line, and ``counts`` how
many documents hold it and the largest of their ids; both are exact. ``filters`` holds cuckoo filters (Fan et al., *Cuckoo
Filter: Practically Better Than Bloom*, 2014), one for each shard of the lines, with two bytes for each line that
some document holds. When documents arrive, their lines are tested there first, and earlier references are only read for
lines that may have some. When documents are deleted, lines that nobody holds any more leave the filters.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import materialise, read_table
from ordkit.session import ensure_checkpoint_dir
from ordkit.sources.batches import append_batch, next_batch, read_latest

WHITE = b" \t\n\v\f\r"
#: Lines that one shard's filter is meant for; more documents mean more shards.
SHARD_LINES = 250_000
#: Lines that each make up more than one ``HOT``-th of all references go to every task. Fewer than ``HOT`` lines can.
HOT = 10_000

REFERENCES = "line binary, doc_id long, held boolean"
COUNTS = "line binary, n_docs long, last_doc long"
FILTERS = "shard int, shards int, n_lines long, slots array<binary>"


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit fingerprints in buckets of four; may also affirm hashes that it doesn't hold.

    It grows by further tables, so nothing has to be added again. They are equal in size: hashes with the same
    fingerprint and bucket can then stand for each other. A hash must only be removed if it was added.
    """

    BUCKETS, LOAD = 1 << 16, 0.8

    def __init__(self, slots: list[bytes] = ()):
        self.tables = [np.frombuffer(s, np.uint16).reshape(-1, 4).copy() for s in slots]

    def slots(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _print(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    def _first(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(self.BUCKETS - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint, from either one."""
        return bucket ^ ((print_.astype(np.int64) * 0x5BD1E995) & (self.BUCKETS - 1))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found, print_, bucket = np.zeros(len(hashes), bool), self._print(hashes), self._first(hashes)
        for table in self.tables:
            for b in (bucket, self._other(bucket, print_)):
                found |= (table[b] == print_[:, None]).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that it doesn't hold yet."""
        print_, bucket, turn = self._print(hashes), self._first(hashes), 0
        while len(bucket):  # one fingerprint for each bucket at a time; a full bucket gives up one of its own
            if turn % 1000 == 0 and (turn or not self.tables or np.count_nonzero(self.tables[-1]) > self.LOAD * self.tables[-1].size):
                self.tables.append(np.zeros((self.BUCKETS, 4), np.uint16))
            table = self.tables[-1]
            _, now = np.unique(bucket, return_index=True)
            free = table[bucket[now]] == 0
            place = np.where(free.any(1), free.argmax(1), turn % 4)
            out = table[bucket[now], place]
            table[bucket[now], place] = print_[now]
            moved = self._other(bucket[now], out)
            bucket = np.concatenate([np.delete(bucket, now), moved[out > 0]])
            print_ = np.concatenate([np.delete(print_, now), out[out > 0]])
            turn += 1

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that it holds."""
        print_ = self._print(hashes)
        for table in self.tables:
            for second in (False, True):
                bucket = self._first(hashes)
                bucket = self._other(bucket, print_) if second else bucket
                rest = np.arange(len(hashes))
                while len(rest):  # one hash for each bucket at a time, as two may share a fingerprint
                    _, now = np.unique(bucket[rest], return_index=True)
                    same = table[bucket[rest[now]]] == print_[rest[now], None]
                    hit = same.any(1)
                    table[bucket[rest[now[hit]]], same[hit].argmax(1)] = 0
                    print_[rest[now[hit]]] = 0
                    rest = np.delete(rest, now)
                keep = print_ > 0
                hashes, print_ = hashes[keep], print_[keep]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What equal lines share: a 128-bit digest of the trimmed line with A-Z lower-cased; None for short lines."""
    line = line.strip(WHITE).lower()  # ``lower`` changes only A-Z in bytes
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def held_lines(min_chars: int):
    """The distinct lines of each document (``doc_id``, ``text`` as bytes)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                found += keys
                ids += [doc_id] * len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["line", "doc_id"])

    return read


def drop_lines(min_chars: int, columns: list[str], common: dict[bytes, int]):
    """Take the lines in ``_drops`` out of each text and count them, as well as ``common`` lines that another document keeps."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for doc_id, text, drops in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_drops"))):
                lines = kept = (text or b"").split(b"\n")
                if drops or (common and doc_id is not None):
                    drops, keys = set(drops or ()), (line_key(line, min_chars) for line in lines)
                    kept = [line for line, key in zip(lines, keys) if key not in drops and common.get(key, doc_id) == doc_id]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.binary()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], columns)

    return write


def _hashes(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), np.uint64).reshape(-1, 2)[:, 0]


def _test(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """Those of a shard's ``lines`` that some document may already hold."""
    known = CuckooFilter(filters["slots"][0]) if len(filters) and len(lines) else CuckooFilter()
    return lines.loc[known.has(_hashes(lines["line"])), ["line"]]


def _update(filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after adding or removing ``lines``."""
    known, n = (CuckooFilter(filters["slots"][0]), filters["n_lines"][0]) if len(filters) else (CuckooFilter(), 0)
    if len(lines):
        hashes, new = _hashes(lines["line"]), lines["new"].to_numpy()
        known.remove(hashes[~new])
        known.add(hashes[new])
        n += new.sum() - (~new).sum()
    first = lines if len(lines) else filters
    return pd.DataFrame({"shard": [first["shard"][0]], "shards": [first["shards"][0]], "n_lines": [n], "slots": [known.slots()]})


class LineIndex:
    """Which lines the documents of a collection hold, in a folder that all executors share.

    Lines count as equal if they are so without white space at both ends and with A-Z lower-cased; those with fewer than
    ``min_chars`` characters are not indexed. Each call writes one numbered batch. A call that failed must be
    repeated with the same documents before any other; this writes the same rows again and changes nothing else.
    """

    def __init__(self, spark: SparkSession, path: str, min_chars: int = 20):
        self.spark, self.min_chars = spark, min_chars
        self._references, self._counts, self._filters = (f"{path}/{name}" for name in ("references", "counts", "filters"))

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` (``doc_id``, ``text``). Rows without an id are left out; rows with equal ids are one document."""
        batch = next_batch(self.spark, self._filters)
        append_batch(self._lines(docs).withColumn("held", F.lit(True)), self._references, batch)
        added = self.spark.read.schema(REFERENCES).parquet(f"{self._references}/batch={batch}").select("line", "doc_id").distinct()
        own = materialise(added.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        filters, shards = self._shards()
        if not shards:
            append_batch(own, self._counts, batch)
            return self._write_filters(own.select("line", F.lit(True).alias("new")), batch)
        lines = own.select("line", self._shard(shards))
        maybe = filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInPandas(_test, "line binary")
        maybe = materialise(maybe)
        earlier = self._held(batch - 1, maybe)
        joint = added.join(maybe, "line", "left_semi").unionByName(earlier).distinct().groupBy("line").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        append_batch(own.join(maybe, "line", "left_anti").unionByName(joint), self._counts, batch)
        new = own.select("line").join(earlier, "line", "left_anti")
        self._write_filters(new.withColumn("new", F.lit(True)), batch)

    def delete(self, docs: DataFrame) -> None:
        """Take the documents named by ``doc_id`` out again, as if they had never been added."""
        batch = next_batch(self.spark, self._filters)
        gone = read_latest(self.spark, self._references, REFERENCES, ["line", "doc_id"], batch - 1, docs.select(F.col("doc_id").cast("long")))
        gone = materialise(gone.where("held").withColumn("held", F.lit(False)))
        append_batch(gone, self._references, batch)
        lines = gone.select("line").distinct()
        left = self._held(batch, lines).groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        left = materialise(lines.join(left, "line", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0).cast("long"))))
        append_batch(left, self._counts, batch)
        self._write_filters(left.where("n_docs = 0").select("line", F.lit(False).alias("new")), batch)

    def counts(self) -> DataFrame:
        """Every line held (``line``, ``n_docs``, ``last_doc``)."""
        return read_latest(self.spark, self._counts, COUNTS, ["line"]).where("n_docs > 0")

    def without_repeats(self, docs: DataFrame, min_docs: int = 3) -> DataFrame:
        """``docs`` without the lines that at least ``min_docs`` documents hold, except in the largest ``doc_id`` holding them.

        ``text`` is replaced; ``n_lines`` counts the lines before (a null or empty text is one empty line) and ``n_dropped``
        those taken out. Columns of ``docs`` with these names are replaced. Rows without an id keep all lines.
        """
        docs = docs.drop("n_lines", "n_dropped", "_drops").withColumn("text", F.col("text").cast("binary"))
        repeated = materialise(self.counts().where(F.col("n_docs") >= min_docs))
        share = (repeated.agg(F.sum("n_docs")).first()[0] or 0) / HOT
        hot, rest = repeated.where(F.col("n_docs") > share), repeated.where(F.col("n_docs") <= share)
        common = {bytes(r["line"]): r["last_doc"] for r in hot.collect()}  # fewer than HOT lines
        lines = self._lines(docs).join(F.broadcast(hot), "line", "left_anti")
        drops = lines.join(rest, "line").where(F.col("last_doc") != F.col("doc_id"))
        drops = drops.groupBy("doc_id").agg(F.collect_set("line").alias("_drops"))
        columns = [*docs.columns, "n_lines", "n_dropped"]
        schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
        return docs.join(drops, "doc_id", "left").mapInArrow(drop_lines(self.min_chars, columns, common), schema).withColumn("text", F.col("text").cast("string"))

    def _lines(self, docs: DataFrame) -> DataFrame:
        texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        return texts.mapInArrow(held_lines(self.min_chars), "line binary, doc_id long")

    def _held(self, until: int, lines: DataFrame) -> DataFrame:
        """Who holds the given lines after batch ``until``."""
        return read_latest(self.spark, self._references, REFERENCES, ["line", "doc_id"], until, lines).where("held").select("line", "doc_id")

    def _shards(self) -> tuple[DataFrame, int]:
        """The latest filter of each shard, and the number of shards (0 at first)."""
        filters = read_latest(self.spark, self._filters, FILTERS, ["shard"])
        return filters, filters.agg(F.max("shards")).first()[0] or 0

    @staticmethod
    def _shard(shards: int):
        return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")

    def _write_filters(self, lines: DataFrame, batch: int) -> None:
        """Add or remove ``lines`` (``line``, ``new``). When lines outgrow the shards, each filter also serves its shard's new halves."""
        filters, before = self._shards()
        total = (filters.agg(F.sum("n_lines")).first()[0] or 0) + lines.where("new").count()
        shards = max(before, 1 << (total // SHARD_LINES).bit_length())
        if before and shards > before:
            filters = filters.withColumns({"shard": F.explode(F.sequence("shard", F.lit(shards - 1), F.lit(before))), "shards": F.lit(shards),
                                           "n_lines": (F.col("n_lines") * before / shards).cast("long")})
        lines = lines.select("line", "new", self._shard(shards), F.lit(shards).alias("shards"))
        updated = filters.groupBy("shard").cogroup(lines.groupBy("shard")).applyInPandas(_update, FILTERS)
        append_batch(updated, self._filters, batch)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For each document, its lines, those that other documents repeat, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = LineIndex(spark, f"{ensure_checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}")
    index.insert(docs)
    return index.without_repeats(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
