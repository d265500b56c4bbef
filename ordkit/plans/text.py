"""Loading exported text files: sequence files (one number per line) and matrix files
(one matrix row per line), with every rejected line kept in a quarantine table.

Lines come as ``text_lines(file_id, line_no, text)`` with the catalog ``text_files``;
folder readers that recover file and line order from plain files live in
``ordkit.sources.textio`` and feed the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import float_value, int_value, split_space, strip_space, token_problem
from ..operators.scan import ordered_scan
from ..sources.tables import read_table
from ..sources.textio import file_number, read_lines, write_sequence

LINE_KEY = ["file_id", "line_no"]


def file_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Lines of catalogued files of one kind, with the file's value kind and ids."""
    files = read_table(spark, root, "text_files").where(F.col("kind") == kind).select(
        "file_id", "kind", "value_kind", "series_id", "chunk_no", "matrix_id"
    )
    lines = read_table(spark, root, "text_lines").select(*LINE_KEY, "text")
    return lines.join(files, on="file_id", how="inner")


def classify_sequence_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted), ``int_value`` and ``float_value`` to sequence lines."""
    token = strip_space(F.col("text"))
    reason = F.when(token == "", F.lit("blank")).otherwise(token_problem(token, F.col("value_kind")))
    is_int = F.col("value_kind") == "int"
    return lines.withColumn("_tok", token).withColumn("reason", reason).select(
        *lines.columns, "reason",
        F.when(F.col("reason").isNull() & is_int, int_value(F.col("_tok"))).alias("int_value"),
        F.when(F.col("reason").isNull() & ~is_int, float_value(F.col("_tok"))).alias("float_value"),
    )


def parse_sequences(lines: DataFrame) -> DataFrame:
    """Accepted lines of sequence files, each with its 0-based index among its file's
    accepted lines in line order. Columns: file_id, idx, line_no, int_value, float_value."""
    good = classify_sequence_lines(lines).where(F.col("reason").isNull())
    indexed = ordered_scan(good, ["line_no"], ["file_id"], index="idx")
    return indexed.select("file_id", "idx", "line_no", "int_value", "float_value")


def load_text_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every sequence file as an indexed sequence typed by its value kind; bad lines left out."""
    return parse_sequences(file_lines(spark, root, "sequence"))


def sequence_rejects(lines: DataFrame) -> DataFrame:
    bad = classify_sequence_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("file_id", "line_no", F.col("kind"), "reason", "text")


def _shape_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrices").select("matrix_id", "n_rows", "n_cols")


def classify_matrix_lines(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """Matrix lines with their tokens and ``reason`` (null when the line is good).

    Blank lines after the last non-blank line of a file are dropped. The expected width
    is the declared column count, else the token count of line 0.
    """
    stripped = lines.withColumn("_s", strip_space(F.col("text")))
    blank = F.col("_s") == ""
    tokens = F.when(~blank, split_space(F.col("_s"))).otherwise(F.array().cast("array<string>"))
    stripped = stripped.withColumn("_toks", tokens)
    # One row per file: its last non-blank line and the token count of its line 0.
    per_file = stripped.groupBy("file_id").agg(
        F.max(F.when(~blank, F.col("line_no"))).alias("_last"),
        F.max(F.when(F.col("line_no") == 0, F.size("_toks"))).alias("_w0"),
    )
    kept = stripped.join(per_file, on="file_id", how="inner").where(
        F.col("_last").isNotNull() & (F.col("line_no") <= F.col("_last"))
    )
    kept = kept.join(shapes, on="matrix_id", how="left")
    width = F.coalesce(F.col("n_cols"), F.col("_w0"))
    probs = F.transform("_toks", lambda t: token_problem(t, F.col("value_kind")))
    worst = (
        F.when(F.exists(probs, lambda p: p == "bad_token"), F.lit("bad_token"))
        .when(F.exists(probs, lambda p: p == "out_of_range"), F.lit("out_of_range"))
    )
    reason = (
        F.when(blank, F.lit("blank"))
        .otherwise(F.coalesce(worst, F.when(width.isNull() | (F.size("_toks") != width), F.lit("ragged"))))
    )
    return kept.withColumn("reason", reason)


def matrix_file_status(classified: DataFrame) -> DataFrame:
    """Per matrix file: accepted when no line is rejected and the declared row count holds."""
    per_file = classified.groupBy("file_id", "matrix_id", "n_rows").agg(
        F.count_if(F.col("reason").isNotNull()).alias("_bad"),
        F.count(F.lit(1)).alias("_lines"),
    )
    ok = (F.col("_bad") == 0) & (F.col("n_rows").isNull() | (F.col("_lines") == F.col("n_rows")))
    return per_file.select("file_id", "matrix_id", ok.alias("accepted"))


def parse_matrices(lines: DataFrame, shapes: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Cells of accepted matrix files: one per token, ``i`` the line number, ``j`` the token position.

    ``classified`` may pass in the result of ``classify_matrix_lines`` already computed."""
    if classified is None:
        classified = classify_matrix_lines(lines, shapes)
    accepted = matrix_file_status(classified).where("accepted").select("file_id")
    good = classified.join(accepted, on="file_id", how="left_semi")
    cells = good.select("matrix_id", "value_kind", F.col("line_no").alias("i"), F.posexplode("_toks").alias("j", "_t"))
    is_int = F.col("value_kind") == "int"
    value = F.when(is_int, int_value(F.col("_t")).cast("double")).otherwise(float_value(F.col("_t")))
    return cells.select("matrix_id", "i", F.col("j").cast("long").alias("j"), value.alias("value"))


def load_text_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Matrix files into cells; a file with a blank, bad or ragged row is rejected whole."""
    return parse_matrices(file_lines(spark, root, "matrix"), _shape_catalog(spark, root))


def rejected_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: every rejected line of sequence and matrix files, with its reason."""
    seq = sequence_rejects(file_lines(spark, root, "sequence"))
    mat = classify_matrix_lines(file_lines(spark, root, "matrix"), _shape_catalog(spark, root))
    mat = mat.where(F.col("reason").isNotNull()).select("file_id", "line_no", "kind", "reason", "text")
    return seq.unionByName(mat)


def file_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Inclusive running totals of accepted lines of integer sequence files, per file in line order."""
    lines = file_lines(spark, root, "sequence").where(F.col("value_kind") == "int")
    good = classify_sequence_lines(lines).where(F.col("reason").isNull())
    out = ordered_scan(good, ["line_no"], ["file_id"], {"total": "int_value"}, index="idx")
    return out.select("file_id", "idx", "line_no", F.col("int_value").alias("value"), F.col("total").cast("long").alias("total"))


def check_running_totals(totals: DataFrame, by=("file_id",), value="value", total="total", idx="idx") -> int:
    """Recount: the number of rows breaking total(idx) - total(idx-1) = value (0 expected)."""
    prev = totals.select(*by, (F.col(idx) + 1).alias(idx), F.col(total).alias("_prev"))
    joined = totals.join(prev, on=[*by, idx], how="left")
    broken = joined.where(F.col(total) - F.coalesce("_prev", F.lit(0)) != F.col(value))
    return broken.count()


def concat_series_files(spark: SparkSession, root: str) -> DataFrame:
    """Each series' exported files appended in (chunk_no, file_id) order, indices shifted."""
    lines = file_lines(spark, root, "sequence").where(F.col("series_id").isNotNull())
    return _concat(lines)


def _concat(lines: DataFrame) -> DataFrame:
    good = classify_sequence_lines(lines).where(F.col("reason").isNull())
    chunk = F.col("chunk_no").cast("long")
    ordered = good.select("series_id", chunk.alias("_chunk"), "file_id", "line_no", "int_value", "float_value")
    out = ordered_scan(ordered, ["_chunk", "file_id", "line_no"], ["series_id"], index="idx")
    return out.select("series_id", "idx", "file_id", "line_no", "int_value", "float_value")


def concat_file_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals over each series' integer files appended in chunk order."""
    lines = file_lines(spark, root, "sequence").where(
        F.col("series_id").isNotNull() & (F.col("value_kind") == "int")
    )
    good = classify_sequence_lines(lines).where(F.col("reason").isNull())
    chunk = F.col("chunk_no").cast("long")
    ordered = good.select("series_id", chunk.alias("_chunk"), "file_id", "line_no", F.col("int_value").alias("value"))
    out = ordered_scan(ordered, ["_chunk", "file_id", "line_no"], ["series_id"], {"total": "value"}, index="idx")
    return out.select("series_id", "idx", "file_id", "line_no", "value", F.col("total").cast("long").alias("total"))


def sequence_folder_lines(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The lines of a folder of sequence files, each named by its ``file_id``, for ``parse_sequences`` and ``sequence_rejects``.

    File and line order come from the files alone; ``files`` (the catalog) supplies each file's value kind.
    """
    lines = read_lines(spark, folder).select(file_number(F.col("file")).alias("file_id"), "line_no", "text")
    cat = files.where(F.col("kind") == "sequence").select("file_id", "kind", "value_kind", "series_id", "chunk_no",
                                                           "matrix_id")
    return lines.join(cat, on="file_id", how="inner")


def matrices_from_folder(spark: SparkSession, folder: str, files: DataFrame, shapes: DataFrame) -> DataFrame:
    """Parse a folder of matrix files, each named by its ``matrix_id``, into cells.

    Row numbers come from the files alone; files with a bad or ragged row are rejected
    whole, as in ``load_text_matrices``.
    """
    lines = read_lines(spark, folder).select(file_number(F.col("file")).alias("matrix_id"), "line_no", "text")
    cat = files.where(F.col("kind") == "matrix").select("file_id", "kind", "value_kind", "matrix_id")
    return parse_matrices(lines.join(cat, on="matrix_id", how="inner"), shapes)


def export_series_text(spark: SparkSession, root: str) -> DataFrame:
    """Each series' integer values as text lines in position order (nulls left out)."""
    from .points import load_current

    cur = load_current(spark, root).where(F.col("units").isNotNull())
    out = ordered_scan(cur.select("series_id", "pos", "units"), ["pos"], ["series_id"], index="line_no")
    return out.select("series_id", "line_no", F.col("units").cast("string").alias("text"))


def write_series_text(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write exported lines as ``series_id=<id>/`` folders of text, lines in line_no order.

    With ``mode="overwrite"`` a rerun replaces the folder instead of adding files. A series
    too large for one task is written as several consecutive part files, whose names
    follow the line order.
    """
    write_sequence(lines, folder, value="text", idx="line_no", by="series_id", mode=mode)


def read_series_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported series files back as (series_id, line_no, text)."""
    lines = read_lines(spark, folder)
    ordered = ordered_scan(lines.select(F.col("series_id").cast("long"), "file", "line_no", "text"),
                           ["file", "line_no"], ["series_id"], index="_n")
    # Part files of one series folder follow the line order in their names.
    return ordered.select("series_id", F.col("_n").alias("line_no"), "text")
