"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.frames import has_word, repartition_if_small
from skyledger.llm.line_chunks import remove_repeated_chunks
from skyledger.llm.quality_rules import drop_low_quality
from skyledger.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from skyledger.llm.sentence_pieces import PieceModel, encode_pieces
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.storage.scratch import materialize_to_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Null and empty texts fail as too short."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document; see ``_unpack_edited_rows``."""
    return _unpack_edited_rows(remove_repeated_chunks(_pack_rows(docs)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and empty texts form a single group. Repeated rows are also deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark in ``sf_dir``; see ``_unpack_edited_rows``."""
    return _unpack_edited_rows(
        decontaminate(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as piece ids (none if null or empty) and flag whether it round-trips."""
    return encode_pieces(
        docs, PieceModel.from_file(tokenizer_file(PIECE_MODEL)), verify=True
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty result.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only recomputes tasks from the current stage.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the row into a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )


def _unpack_edited_rows(edited: DataFrame) -> DataFrame:
    """Unpack rows with their updated text and length, dropping those with no words left."""
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in edited.schema["doc"].dataType.names:
        doc = doc.withField("n_chars", F.length("text").cast("long"))
    return edited.filter(has_word("text")).select(doc.alias("doc")).select("doc.*")
