"""Each operator over the whole of its table below `root`, with its production parameters."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.chat import read_turns, training_examples, unescaped
from tiermart.llm.context_tree import score_texts
from tiermart.llm.jaccard_join import overlapping_documents
from tiermart.llm.mixing import mix_sources
from tiermart.llm.near_duplicates import near_duplicates
from tiermart.llm.neighbours import nearest
from tiermart.llm.pieces import encode_texts
from tiermart.llm.quality import quality_verdicts
from tiermart.llm.repeated_lines import without_repeated_lines
from tiermart.llm.repeated_strings import without_repeats
from tiermart.llm.sharding import shard_rows
from tiermart.llm.source_divergence import source_divergence
from tiermart.llm.term_search import ranked_documents


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_verdicts(_table(spark, root, "documents").select("doc_id", "lang", "text")).drop("text", "lang")


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What exact removal of repeated 200-byte strings leaves of every document."""
    return without_repeats(_table(spark, root, "documents")).drop("kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with target weights takes from every document."""
    return mix_sources(_table(spark, root, "documents"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document, and whether decoding them restores its text."""
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), piece_model())
    return encoded.select("doc_id", "n_tokens", "token_ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(_table(spark, root, "documents"))


DIGESTS = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
)


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["longest"])
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            trained = "".join(unescaped(part["reply"]) for part in row["replies"])
            rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": sha256(said.encode()).hexdigest()})
            rows[-1] |= {"loss_chars": len(trained), "loss_sha256": sha256(trained.encode()).hexdigest(), "formatted_chars": row["formatted_chars"]}
        yield pa.RecordBatch.from_pylist(rows, DIGESTS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its training examples hold, read back from their texts.

    n_turns and turns_sha256 cover all turns, loss_chars and loss_sha256 the trainable
    text, and formatted_chars counts the characters of all its examples.
    """
    reply = F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    by_conversation = (
        training_examples(conversations)
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "position").alias("longest"),
            F.sort_array(F.collect_list(F.struct("position", reply.alias("reply")))).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return by_conversation.mapInArrow(_conversation_digests, schema)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot for every document; shards differ by one row at most."""
    documents = _table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    placed = shard_rows(documents, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learnt from four fifths of them."""
    return score_texts(_table(spark, root, "documents"))


def overlapping_texts(spark: SparkSession, root: str) -> DataFrame:
    """The component of every document among those that share four fifths of their five-word runs."""
    return overlapping_documents(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of every source lies from the other sources of its language, and in which terms."""
    return source_divergence(_table(spark, root, "documents"))
