"""Plain text files in and out.

Reading recovers each line's file and line number from the files alone: Spark reads
a large file as several splits, so the order key is (file path, split start, id within
the split). The id is only stable for one read, so the read is checkpointed once into
the session's checkpoint folder before positions are derived with the ordered scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import float_value, int_value, split_space, strip_space, token_problem
from ..operators.scan import ordered_scan
from ..session import ensure_checkpoint_dir


def read_lines(spark: SparkSession, path: str, per_file: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` as (file, line_no, text, partition columns...).

    Only '\\n' ends a line, so a '\\r' before it stays part of the text. Folders named
    ``key=value`` become columns, as in any partitioned Spark table. With ``per_file``
    false the files are one text in file-name order (as written by ``write_sequence``)
    and ``line_no`` runs across them.
    """
    ensure_checkpoint_dir(spark)
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = [c for c in raw.columns if c != "value"]
    located = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("text"),
        *parts,
    ).checkpoint(eager=True)
    numbered = ordered_scan(located, ["_block", "_mid"], ["file"], index="line_no")
    # The line reader drops a UTF-8 byte-order mark at the start of a file. The file size
    # minus the bytes of its lines and newlines is 3 (2 without a final newline) exactly
    # when one was dropped, so it is put back in front of line 0. The size of a compressed
    # file says nothing about its text.
    sizes = located.groupBy("file").agg(
        (F.first("_size") - F.sum(F.octet_length("text")) - F.count(F.lit(1))).alias("_extra")
    )
    marked = numbered.join(sizes, on="file", how="left")
    packed = F.col("file").rlike(r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate|xz)$")
    bom = (F.col("line_no") == 0) & F.col("_extra").isin(2, 3) & ~packed
    text = F.when(bom, F.concat(F.lit("\ufeff"), F.col("text"))).otherwise(F.col("text"))
    lines = marked.select("file", "line_no", text.alias("text"), *parts)
    if per_file:
        return lines
    across = ordered_scan(lines.withColumnRenamed("line_no", "_in_file"), ["file", "_in_file"], [], index="line_no")
    return across.select("file", "line_no", "text", *parts)


def read_sequence(spark: SparkSession, path: str, dtype: str = "long", per_file: bool = False) -> DataFrame:
    """One number per line becomes ``(file, idx, value)``; idx counts accepted lines.

    By default the files under ``path`` are one sequence in file-name order (as written by
    ``write_sequence``); with ``per_file`` each file is its own sequence. ``dtype`` is
    'long' or 'double'; lines that are blank or not a number are left out.
    """
    kind = F.lit("int" if dtype in ("long", "int", "bigint") else "float")
    lines = read_lines(spark, path, per_file).withColumn("_tok", strip_space(F.col("text")))
    good = lines.where((F.col("_tok") != "") & token_problem(F.col("_tok"), kind).isNull())
    value = int_value(F.col("_tok")) if dtype in ("long", "int", "bigint") else float_value(F.col("_tok"))
    good = good.withColumn("value", value)
    out = ordered_scan(good, ["line_no"], ["file"] if per_file else [], index="idx")
    return out.select("file", "idx", "value")


def read_matrix(spark: SparkSession, path: str, per_file: bool = False) -> DataFrame:
    """A matrix text: line i, white-space separated token j becomes a double cell.

    By default the files under ``path`` hold one matrix in file-name order; with
    ``per_file`` each file is a matrix of its own. Raises ``ValueError`` on a blank line
    (before the end), a bad token, or ragged rows.
    """
    lines = read_lines(spark, path, per_file).withColumn("_s", strip_space(F.col("text")))
    if not per_file:
        lines = lines.withColumn("file", F.lit(path))
    last = lines.where(F.col("_s") != "").groupBy("file").agg(F.max("line_no").alias("_last"))
    lines = lines.join(last, on="file").where(F.col("line_no") <= F.col("_last"))
    toks = lines.withColumn("_toks", split_space(F.col("_s")))
    checks = toks.groupBy("file").agg(
        F.count_if(F.col("_s") == "").alias("blank"),
        F.count_if(F.exists("_toks", lambda t: token_problem(t, F.lit("float")).isNotNull())).alias("bad"),
        F.countDistinct(F.size("_toks")).alias("widths"),
    ).where((F.col("blank") > 0) | (F.col("bad") > 0) | (F.col("widths") > 1))
    problems = checks.limit(1).collect()
    if problems:
        row = problems[0]
        raise ValueError(f"malformed matrix file {row['file']}: {row.asDict()}")
    cells = toks.select("file", F.col("line_no").alias("i"), F.posexplode("_toks").alias("j", "_t"))
    return cells.select("file", "i", F.col("j").cast("long").alias("j"), float_value(F.col("_t")).alias("value"))


def write_sequence(seq: DataFrame, path: str, value: str = "value", idx: str = "idx",
                   by: str | None = None, mode: str = "errorifexists") -> None:
    """Write values in index order, one per line; with ``by``, one folder per group.

    One sequence is range-partitioned on idx, so a large one is written by many tasks as
    consecutive part files whose names follow the index order. Each group is one file.
    ``mode`` is Spark's save mode; replacing an existing folder is the caller's choice.
    """
    out = seq.repartition(by).sortWithinPartitions(by, idx) if by else seq.repartitionByRange(idx).sortWithinPartitions(idx)
    text = F.col(value).cast("string").alias("value")
    if by:
        out.select(by, text).write.mode(mode).partitionBy(by).text(path)
    else:
        out.select(text).write.mode(mode).text(path)


def write_files(lines: DataFrame, folder: str, key: str, order: str = "line_no", text: str = "text") -> int:
    """Write one text file per value of ``key``, named by it, with its lines in ``order``; returns the number of files.

    Spark's own writers choose their file names, so tasks write through Arrow's file systems here, line by line. A
    file appears under its name once it is complete: a repeated task replaces it with the same lines, and so does a
    later run. ``folder`` must be reachable under this address from all machines.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = out = None
        part, done = f"{root}/_{uuid.uuid4().hex}", 0

        def finish() -> int:
            if out is None:
                return 0
            out.close()
            store.move(part, f"{root}/{name}")
            return 1

        for batch in batches:
            for key_value, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None or key_value != name:
                    done += finish()
                    name, out = key_value, store.open_output_stream(part, compression=None)
                out.write((line or "").encode() + b"\n")
        yield pa.RecordBatch.from_arrays([pa.array([done + finish()], pa.int64())], ["files"])

    ordered = lines.repartition(key).sortWithinPartitions(key, order).select(F.col(key).cast("string"), text)
    return ordered.mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0


def file_number(file: Column) -> Column:
    """The number that a file is named by, without any ending."""
    return F.regexp_extract(file, r"(-?\d+)(\.\w+)*$", 1).cast("long")
