"""Predefined corpus queries. Each applies one operator to a full table in a directory of Parquet files.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``embeddings`` (vec_id, embedding). Queries whose result can be expressed in SQL have a
``.sql`` file next to this module.
"""

from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from cardwarden.llm.additive_model import AdditiveModel
from cardwarden.llm.embedding_dedup import find_near_duplicate_vectors
from cardwarden.llm.language_id import identify_language, learn_language_profiles
from cardwarden.llm.mixing import sample_to_targets, with_tokens_and_topic
from cardwarden.llm.near_dedup import near_duplicate_groups
from cardwarden.llm.piece_encoding import encode
from cardwarden.llm.piece_model import PieceModel
from cardwarden.llm.pii import detect_pii
from cardwarden.llm.pii_formats import PII_KINDS
from cardwarden.llm.quality_classifier import score_quality, train_quality_model
from cardwarden.llm.quality_rules import apply_quality_rules, train_ngram_regression
from cardwarden.llm.raking import TemperedShares
from cardwarden.llm.sketches import SimilarityConfig
from cardwarden.llm.substring_dedup import remove_repeated_passages
from cardwarden.llm.toxicity import score_toxicity, train_toxicity_model


class HoldoutFold(NamedTuple):
    """Documents excluded from training: those where the CRC-32 of the id modulo ``modulus`` equals ``remainder``."""

    modulus: int
    remainder: int

    def is_held_out(self) -> Column:
        """Return a boolean column that is true when ``doc_id`` is in the holdout fold."""
        return (
            crc32(col("doc_id").cast("string")) % self.modulus == self.remainder
        ).alias("held_out")


QUALITY_FOLD, MIN_QUALITY = HoldoutFold(4, 2), 0.7
TOXICITY_FOLD = HoldoutFold(5, 0)
MIN_TOXICITY = 0.5
LANGUAGE_FOLD = HoldoutFold(4, 2)

# The mix samples 70% of the tokens. The largest sources contribute the most, and smaller languages are upweighted.
MIX_TARGETS = {
    "source": TemperedShares(0.5),
    "lang": TemperedShares(0.7),
    "topic": TemperedShares(0.8),
}
MIX_TOKEN_SHARE = 0.7


def fit_folder_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train an additive model on the quality labels in ``data_dir``, excluding the holdout fold."""
    train_labels = _read_labels(spark, data_dir, "quality").where(
        ~QUALITY_FOLD.is_held_out()
    )
    return train_quality_model(_read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a 0.7 threshold."""
    scored = score_quality(
        _read_documents(spark, data_dir), fit_folder_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, QUALITY_FOLD, MIN_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label at a 0.5 threshold."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").where(~TOXICITY_FOLD.is_held_out())
    )
    return _select_predictions(score_toxicity(docs, model), TOXICITY_FOLD, MIN_TOXICITY)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at a 0.9 cosine similarity threshold, its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded = encode(
        _read_documents(spark, data_dir), PieceModel.load(model_path), verify=True
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language's profile."""
    docs = _read_documents(spark, data_dir)
    profiles = learn_language_profiles(docs.where(~LANGUAGE_FOLD.is_held_out()))
    return identify_language(docs, profiles).select(
        "doc_id", LANGUAGE_FOLD.is_held_out(), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents. Return removal stats and a hash of each remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and ``kept`` flag in a mix balanced by source, language and topic."""
    mixed = sample_to_targets(
        with_tokens_and_topic(_read_documents(spark, data_dir)),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    )
    return mixed.select("doc_id", *MIX_TARGETS, "n_tokens", "probability", "kept")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules and n-gram model."""
    docs = _read_documents(spark, data_dir)
    model = train_ngram_regression(docs, _read_labels(spark, data_dir, "quality"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on three-word shingles) and whether it is kept."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's known-format PII, plus all PII spans, including discovered ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def read_sql_file(name: str) -> str:
    """Read a ``.sql`` file (DuckDB dialect) from this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(column).alias("label")
    )


def _select_predictions(
    scored: DataFrame, fold: HoldoutFold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", fold.is_held_out(), "score", predicted)
