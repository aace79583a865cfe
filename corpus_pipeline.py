"""A training corpus from raw documents: language identification, removal of repeated lines and near-duplicates, mixing of
the sources, and packing into sequences.

Every stage takes the documents that the one before it wrote, and returns documents; the last returns the pieces of its
sequences. Columns of the documents are kept, and n_chars follows the text.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import UNDETERMINED, identify_languages, training_samples
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.mixing import mixed_documents
from strata.llm.near_dedup import keep_one_of_each
from strata.llm.packing import pack_documents
from strata.llm.tables import read_table
from strata.session import shared_dir


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns, with n_chars counted anew."""
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select(*(chars.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and label the others that have no language.

    Where no labelled text is there to learn from, they keep a null language.
    """
    found = identify_languages(docs, training_samples(docs)).withColumn("lang_pred", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return found.where(F.col("lang_pred").isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*(f"`{c}`" for c in docs.columns))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more hold."""
    return _documents(drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return _documents(mixed_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens; the vocabulary's folder is in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each over the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs
