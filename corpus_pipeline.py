"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, folder of the tables) and works on all rows that the stage before it kept.
All but the last return the columns of ``documents``. ``STAGES`` lists them in order; ``run`` applies them,
with each stage's result written as Parquet to the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordkit.llm.common import read_table
from ordkit.llm.contamination import find_contamination
from ordkit.llm.mixing import mix_sources, word_count
from ordkit.llm.neardup import near_duplicates
from ordkit.llm.quality import fit_quality, score_quality
from ordkit.llm.toxicity import fit_toxicity, score_toxicity
from ordkit.session import ensure_checkpoint_dir

#: Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
    return scored.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.where(~F.col("toxic")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, once if it is repeated.

    Documents without an id take part with a number beyond all ids, made from their content.
    """
    stand_in = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(1 << 62)
    numbered = docs.withColumn("_id", F.coalesce("doc_id", stand_in))
    kept = near_duplicates(numbered.select(F.col("_id").alias("doc_id"), "text")).where("kept and n_shingles > 0").select(F.col("doc_id").alias("_id")).distinct()
    worded = numbered.where(word_count(F.col("text")) > 0).join(kept, "_id", "left_semi").select(*docs.columns)
    return worded.dropDuplicates().unionByName(docs.where(word_count(F.col("text")) == 0))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which at least one word in twenty repeats a passage of ``benchmark``."""
    return find_contamination(docs, read_table(spark, root, "benchmark")).where(~F.col("contaminated")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets; ``copy`` numbers a document's repetitions from 1."""
    mixed = mix_sources(docs, word_count(F.col("text"))).where("repeats > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, root, "documents"), f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
