"""Predefined corpus reports: each applies one operator to a whole table in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.frames import repartition_if_small
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.kneser_ney import train_language_model
from skyledger.llm.licenses import default_signatures, scan_licenses
from skyledger.llm.line_chunks import remove_repeated_chunks
from skyledger.llm.mentions import CANDIDATE, KINDS
from skyledger.llm.personal_data import find_personal_data
from skyledger.llm.quality_rules import assess_quality
from skyledger.llm.sentence_pieces import PieceModel, encode_pieces
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.storage.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Rules whose results are also reported separately, as a baseline for the others.
BASE_QUALITY_RULES = ("too_short", "repeated_passages")
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder, repartitioning a small one to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _join_sorted_distinct(values: Column) -> Column:
    """Deduplicate the values, sort them as strings and join them with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained with a 20% holdout."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = train_language_model(
        docs.filter(~F.col("held_out")), new_scratch_path(spark, "model")
    )
    return model.score(docs, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the multi-line chunks that also occur in an earlier document."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and, if it has any, its decontaminated text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_contaminated = F.col("n_hit") > 0
    return decontaminate(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        is_contaminated.alias("contaminated"),
        "longest_match",
        F.when(is_contaminated, F.col("text")).alias("cut_text"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, its rule violations and whether it is kept."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.lit([*BASE_QUALITY_RULES])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they round-trip to the original text."""
    model = PieceModel.from_file(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(read_table(spark, folder, "documents"), model, verify=True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the seed spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_personal_data(docs).documents.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(*KINDS), 256).alias("base_sha256"),
        format_spans(*KINDS, CANDIDATE).alias("spans"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and where the four most common license names occur."""
    signatures = default_signatures()
    patterns = [signature.pattern for signature in signatures]
    base_rule_ids = [patterns.index(phrase) for phrase in BASE_LICENSE_PHRASES]
    scanned = scan_licenses(read_table(spark, folder, "documents"), signatures)
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.concat(base_matches["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


def token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_path,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    stored = read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
