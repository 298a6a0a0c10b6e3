"""From raw documents to training tokens, in stages that are each stored.

``STAGES`` lists the stages in order. Each takes the session, the documents that the
stage before kept and the folder of source tables, and returns documents again; the
last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe import ByteBpe, rank_file
from larder.llm.jaccard import near_documents
from larder.llm.lines import SHORTEST, without_repeated_lines
from larder.llm.mixing import mixed
from larder.llm.quality import quality_score, train_quality
from larder.llm.storage import stored

#: Documents with a lower quality score leave.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the ``labels`` table."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows under numbers of their own as ``doc_id``, with their id as ``_id``, so that rows without an id or with a repeated one take part too.

    The numbers follow the files and rows of a stored table, so they are the same each time it is read.
    """
    return docs.withColumnRenamed("doc_id", "_id").withColumn("doc_id", F.monotonically_increasing_id())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any text go.

    So do those of which less than a tenth is left, in short lines only: scraps of a copied text.
    """
    cleaned = without_repeated_lines(_numbered(docs).withColumn("_before", F.length("text")), count="_removed").where("_removed = 0 or trim(text) <> ''")
    short = ~F.exists(F.split("text", "\n"), lambda line: F.length(F.trim(line)) >= SHORTEST)
    scraps = (F.col("_removed") > 0) & short & (F.length("text") * 10 < F.col("_before"))
    cleaned = cleaned.where(~F.coalesce(scraps, F.lit(False)))
    size = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).withColumn("doc_id", F.col("_id")).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    rows = _numbered(docs)
    copies = near_documents(rows).where("not kept").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").withColumn("doc_id", F.col("_id")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, written in training order."""
    return mixed(docs, most_repeats=2.0).orderBy("position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "source", ByteBpe(rank_file()).encode(F.col("text")).alias("ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the stored tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
