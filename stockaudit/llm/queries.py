"""The operators applied to a folder of tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.llm.chats import training_chats
from stockaudit.llm.curriculum import plan_mix
from stockaudit.llm.licenses import known_licenses, scan_licenses
from stockaudit.llm.line_quality import quality_report
from stockaudit.llm.manifest import build_manifest
from stockaudit.llm.near_duplicates import near_duplicate_components
from stockaudit.llm.neighbours import nearest_neighbours
from stockaudit.llm.personal_data import personal_data_report
from stockaudit.llm.pieces import read_model, round_trips
from stockaudit.llm.quality_model import score_quality
from stockaudit.llm.url_rules import judge_urls
from stockaudit.llm.warc_bundles import read_bundles, write_bundles
from stockaudit.llm.whitening import whiten
from stockaudit.session import scratch_path
from stockaudit.sources.tables import load_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicate_components(load_table(spark, tables_dir, "documents"), shingle_words=2)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether they decode to the text."""
    return round_trips(load_table(spark, tables_dir, "documents"), read_model())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and document quality of all documents."""
    return quality_report(load_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, in order of first use."""
    mix = plan_mix(load_table(spark, tables_dir, "documents")).select("doc_id", "mix.*")
    return (mix.withColumn("first_due", F.get("due", F.lit(0)))
            .orderBy(F.col("first_due").asc_nulls_last(), "doc_id"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in all documents."""
    return personal_data_report(load_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return scan_licenses(load_table(spark, tables_dir, "documents"), known_licenses(spark))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages. A page's address ends in the id of
    the document made from it, whose label says whether the page was bad."""
    pages, labels = load_table(spark, tables_dir, "pages"), load_table(spark, tables_dir, "labels")
    made = F.expr(r"try_cast(regexp_extract(url, r'/([0-9]+)[^/0-9]*/?[^/]*$', 1) AS bigint)")
    labelled = pages.select("url", made.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, labelled)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations that no longer one continues, rendered for training."""
    return training_chats(load_table(spark, tables_dir, "conversations"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC bundles, and what the bundles give back."""
    path = scratch_path(spark, "page-archive")
    write_bundles(load_table(spark, tables_dir, "pages"), path)
    return read_bundles(spark, path).drop("payload")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which every
    seventh document or so, by its id's checksum, claims one character more."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    checked = build_manifest(load_table(spark, tables_dir, "documents"), {"n_chars": F.col("n_chars") + altered})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight whitened components of all vectors. Deviations beyond a long are null."""
    return whiten(load_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that never sees the labels of a
    fixed quarter, which ``held_out`` marks for measuring it."""
    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))

    labels = load_table(spark, tables_dir, "labels").filter(~held_out())
    scored = score_quality(load_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
