"""Jobs over a data folder: each reads its whole tables and returns one row per document, page or piece."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convlens.llm import best_fit, byte_pairs, exact_dedup, language, main_text, near_duplicates, packing, passage_dedup, quality_model, quality_rules, source_divergence, token_alignment, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A document's fold by the checksum of its id, so that splits are the same everywhere."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_lines(folder: str | None = None) -> list[bytes]:
    """The byte-level vocabulary in `folder`, or else in the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read().splitlines()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    lines = rank_lines()
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), lines)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_pairs.decode_ids(encoded, lines).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    found = exact_dedup.exact_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048, one row per piece."""
    pieces = packing.pack_examples(_table(spark, data_dir, "documents"), rank_lines(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    cut = passage_dedup.without_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), quality_rules.WHITE_SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model.fit_quality(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    return _scored(quality_model.score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    return _scored(toxicity.score_toxicity(docs, model), 0.5)


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in as few sequences of 2048 as possible, documents kept whole where they fit."""
    pieces = best_fit.pack_best_fit(_table(spark, data_dir, "documents"), rank_lines(), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def token_links(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up over every document."""
    files = [open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with files[0], files[1]:
        contents = [f.read() for f in files]

    def digest(groups: str) -> str:
        return hashlib.sha256(groups.encode()).hexdigest() if groups else ""

    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), *contents, written=digest).withColumnRenamed("groups", "groups_sha256")
