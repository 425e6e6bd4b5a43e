"""Convert raw documents to token ids: quality filtering, near-deduplication, PII redaction, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns. In every stage, text is
never truncated, identical rows are treated identically, empty input produces empty output, and extra columns are
never modified, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from cardwarden.llm.mixing import sample_to_targets, with_tokens_and_topic
from cardwarden.llm.near_dedup import drop_near_duplicates
from cardwarden.llm.piece_encoding import encode
from cardwarden.llm.piece_model import PieceModel
from cardwarden.llm.pii import redact_personal_data
from cardwarden.llm.quality_classifier import score_quality
from cardwarden.llm.queries import (
    MIN_QUALITY,
    MIX_TARGETS,
    MIX_TOKEN_SHARE,
    fit_folder_quality_model,
)
from cardwarden.llm.sketches import SimilarityConfig
from cardwarden.storage.scratch import tidy


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    The threshold is inclusive, null text is scored as empty text, and only the text column affects the score.
    """
    scored_df = score_quality(
        _pack_row_struct(docs, "text"), fit_folder_quality_model(spark, sf_dir)
    )
    return scored_df.where(col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    The threshold is inclusive. Rows with a null id, null text or text with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the redacted documents.

    Other rows, including those with null or empty text, are unchanged. Rows with a null id are still redacted.
    """
    redacted_df = redact_personal_data(_pack_row_struct(docs, "doc_id", "text"))
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights.

    A null source or language is treated as its own category. Null or empty text has zero weight and no topic.
    """
    annotated_df = with_tokens_and_topic(
        _pack_row_struct(docs, "doc_id", "text", "source", "lang")
    )
    return (
        sample_to_targets(annotated_df, MIX_TARGETS, MIX_TOKEN_SHARE)
        .where("kept")
        .select("row.*")
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``token_ids`` and token count. Null or empty text has no tokens."""
    encoded_df = encode(docs, PieceModel.load(model_path))
    return encoded_df.select(
        "doc_id", "token_ids", size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet in the shared directory and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with tidy(spark) as persist_result:
            docs = persist_result(stage(spark, docs, sf_dir))
    return docs


def _pack_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack all columns into a ``row`` struct, so operator output cannot overwrite them."""
    return docs.select(*required_cols, struct("*").alias("row"))
