"""Job entry points that take `(spark, data_dir)` and run a corpus operator over a full table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.chat import format_conversations
from starload.llm.lattice_dedup import dedup_embeddings
from starload.llm.line_dedup import dedup_lines
from starload.llm.lm_scoring import score_documents
from starload.llm.minhash_forest import jaccard_join
from starload.llm.mixing import cyclic_weights, plan_mix
from starload.llm.packing import pack_documents
from starload.llm.quality_classifier import classify_quality, fit_text_model
from starload.llm.quality_rules import COUNTS, apply_rules
from starload.llm.surrogates import replace_personal_data
from starload.llm.tokens import Vocabulary
from starload.sources.tables import read_table

# Source weights cycle through 5, 2 and 1. The budget is 150% of the corpus, in at most two epochs.
TRAINING_MIX = {"weighting": cyclic_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2}

# Spark redacts a config value from logs when its key contains "secret".
SURROGATE_KEY_SETTING = "spark.starload.surrogates.secret"


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{directory}/word_bpe_49k.json"
    return Vocabulary(path, end_id=1, drops_spaces=True, letter_runs=True)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_table(spark, data_dir, "documents")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and hash each remaining text."""
    kept_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    deduped_df = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, using the secret key in `SURROGATE_KEY_SETTING` if set."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode()
    masked_df = replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return masked_df.withColumn("n_entities", F.size("entities").cast("bigint"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    chunks_df = pack_documents(
        read_documents(spark, data_dir), training_vocabulary(tokenizer_dir)
    )
    ids_crc32 = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_documents(spark, data_dir))


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules with thresholds adapted to each document's language and source."""
    evaluated_df = apply_rules(read_documents(spark, data_dir))
    return evaluated_df.select("doc_id", *COUNTS, "base_failed", "kept", "failed_rules")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document under `TRAINING_MIX`."""
    plan_df = plan_mix(read_documents(spark, data_dir), **TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, using a model trained on `labels`.

    The documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = read_documents(spark, data_dir)
    model = fit_text_model(docs, read_table(spark, data_dir, "labels"))
    return classify_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the `embeddings` that have a cosine similarity of at least 0.9."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the `conversations` as training texts, with a loss mask over the assistant's turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model trained on 90% of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_documents(spark, data_dir), is_held_out).select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        *("base_score", "score", "perplexity"),
    )
