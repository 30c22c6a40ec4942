"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. All but the last return the
columns of `documents`; `n_chars` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.mixing import mixed_documents
from tiermart.llm.near_duplicates import one_of_each
from tiermart.llm.pieces import encode_texts
from tiermart.llm.quality import quality_verdicts
from tiermart.llm.queries import piece_model
from tiermart.llm.repeated_lines import without_repeated_lines
from tiermart.llm.storage import checkpointed


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_verdicts(docs).where("kept").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat earlier ones."""
    cleaned = without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them; those without words go."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unrepeated_lines),
    ("near duplicates", unlike_documents),
    ("source mix", weighted_sources),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below `sf_dir`; each stage's rows are written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
