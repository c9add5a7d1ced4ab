"""From raw documents to a training corpus in five stages.

Bad lines and documents go, one document of each group of near duplicates
stays, personal data is masked, sources are mixed to their target weights in
training order, and texts become piece ids. Each stage reads what the one before
it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockaudit.llm.curriculum import mix_in_training_order
from stockaudit.llm.line_quality import keep_clean_documents
from stockaudit.llm.near_duplicates import drop_near_duplicates
from stockaudit.llm.personal_data import mask_personal_data
from stockaudit.llm.pieces import add_pieces, read_model
from stockaudit.session import stored
from stockaudit.sources.tables import load_table


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_in_training_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return add_pieces(docs, read_model())


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_copies),
    ("personal data", mask_people),
    ("source mix", mix_sources),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
