"""The operators of this subpackage applied to a folder of tables.

Each function takes a Spark session and a folder with ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, and returns one row per
input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm import alignment, best_fit, bpe, html_text, language_id, packing, phrases, quality_classifier, quality_rules, repeated_text, similar_sets, similar_vectors, unigram, warc
from airmart.llm.scratch import join_known, new_path, stored
from airmart.llm.text_stats import with_counts


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of all documents, kept apart from every model's training rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def adaptive_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(_table(spark, sf_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from a model of the labelled ones."""
    stats = stored(with_counts(_table(spark, sf_dir, "documents"), ("doc_id",)), "text-counts")
    labels = _table(spark, sf_dir, "labels").where(~_held_out())
    model = quality_classifier.fit(stats.join(labels, "doc_id"))
    scored = stats.select("doc_id", _held_out().alias("held_out"), model.score_counts().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from a model of the documents that name theirs."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit(docs.where(~_held_out()))
    found = docs.select("doc_id", _held_out().alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with a checksum of each piece."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), bpe.vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return similar_sets.similar_documents(_table(spark, sf_dir, "documents"))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing passages of 200 repeated bytes does to every document."""
    cut = repeated_text.remove_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("repeats.spans", F.lit(0).cast("bigint"), lambda n, span: n + span["length"])
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats.spans").cast("bigint").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return similar_vectors.link_vectors(_table(spark, sf_dir, "embeddings"))


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe each capture."""
    path = new_path(spark, "archive")
    warc.write_archive(_table(spark, sf_dir, "pages"), path)
    return described_captures(warc.read_records(spark, path))


def described_captures(records: DataFrame) -> DataFrame:
    """Length and digest of each capture's payload as it was read; a revisit has those of the response that it names."""
    full = F.col("type") == "response"
    body = warc.payload(F.col("block"))
    read = F.when(full, F.struct(F.octet_length(body).cast("bigint").alias("payload_bytes"), warc.digest_of(body).alias("payload_digest")))
    # Payloads end here, in the task that reads them.
    light = records.withColumn("read", read).withColumn("block", F.when(~full, F.col("block")))
    about = F.filter("others", lambda r: r["type"] == "metadata")[0]["block"].cast("string")
    page_id = F.regexp_extract(about, r"(?m)^page-id: (-?\d+)", 1).cast("bigint").alias("page_id")
    found = stored(warc.captures(light).select(page_id, "record_id", "type", "refers_to", "read.*"), "captures")
    named = found.where("type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    earlier = found.where(full).join(named, "record_id", "left_semi")
    earlier = earlier.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("digest"))
    response = F.regexp_extract("refers_to", r"capture:(-?\d+):", 1)
    return join_known(found, stored(earlier, "revisited"), "left", "refers_to").select(
        "page_id",
        F.coalesce("payload_bytes", "n").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", response.cast("bigint")).alias("refers_to"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract(_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def unigram_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of every document and the text that they decode to."""
    docs = _table(spark, sf_dir, "documents")
    vocabulary = unigram.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram.encode_documents(docs, vocabulary).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "log_score", "decoded")


def whole_document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, whole where they fit, in few sequences of 2048 tokens, with a checksum of each piece."""
    pieces = best_fit.pack(_table(spark, sf_dir, "documents"), bpe.vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    return alignment.align_documents(_table(spark, sf_dir, "documents"), bpe.vocabulary(), alignment.piece_model())


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words keep together best."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))
