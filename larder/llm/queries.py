"""The operators applied to whole tables: one function of ``(spark, folder)`` each.

``folder`` holds the Parquet tables ``documents``, ``labels``, ``embeddings`` and
``pages``. Every function reads all rows and all of each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import quality
from larder.llm.bpe import ByteBpe, rank_file
from larder.llm.cosine import near_vectors
from larder.llm.ctw import scored
from larder.llm.jaccard import near_documents
from larder.llm.lines import without_repeated_lines
from larder.llm.mixing import mixed
from larder.llm.passages import repeated_passages
from larder.llm.tokenfiles import read_token_files, word_tokenizer_file, write_token_files
from larder.llm.topk import quantized, top_k
from larder.llm.webpages import main_text
from larder.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document, from the CRC of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality(documents, labels.where(_fold(F.col("doc_id")) != 0))
    scored = documents.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"),
                              quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes that they decode to."""
    bpe = ByteBpe(rank_file())
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from compressed files."""
    files = work_path(spark, "llm", "token_files", fresh=True)
    write_token_files(_table(spark, folder, "documents"), files, word_tokenizer_file())
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors whose cosine is at least 0.9."""
    return near_vectors(_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by five-word n-grams at a similarity of 0.8."""
    return near_documents(_table(spark, folder, "documents"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many went."""
    return without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as the source mixture takes them: each at least once, none of a source over twice as often."""
    return mixed(_table(spark, folder, "documents"), most_repeats=2.0).select("doc_id", "source", "epoch", "block", "weight", "position")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a context tree and by word counts; fold 1 is held out."""
    held_out = _fold(F.col("doc_id")) == 1
    documents = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("training"))
    return scored(documents).drop("training")


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that repeat an earlier place of the corpus."""
    return repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
