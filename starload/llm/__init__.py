"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it."""

from starload.llm.chat import ChatFormat, format_conversations
from starload.llm.lattice_dedup import dedup_embeddings
from starload.llm.line_dedup import dedup_lines, drop_common_lines
from starload.llm.lm_scoring import NgramModel, score_documents
from starload.llm.minhash_forest import Forest, drop_near_duplicates, jaccard_join
from starload.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from starload.llm.packing import assemble_sequences, pack_documents
from starload.llm.quality_classifier import classify_quality, fit_text_model
from starload.llm.quality_rules import apply_rules, filter_by_rules
from starload.llm.surrogates import replace_personal_data
from starload.llm.tokens import Vocabulary

__all__ = [
    "ChatFormat",
    "Forest",
    "NgramModel",
    "Vocabulary",
    "apply_rules",
    "assemble_sequences",
    "classify_quality",
    "cyclic_weights",
    "dedup_embeddings",
    "dedup_lines",
    "drop_common_lines",
    "drop_near_duplicates",
    "filter_by_rules",
    "fit_text_model",
    "format_conversations",
    "jaccard_join",
    "mix_sources",
    "named_weights",
    "pack_documents",
    "plan_mix",
    "replace_personal_data",
    "score_documents",
]
