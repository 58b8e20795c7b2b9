"""Queries that run each operator with default settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from crystal_screen.llm.class_model import score_texts, train_class_model
from crystal_screen.llm.decontamination import find_contamination
from crystal_screen.llm.line_dedup import drop_duplicate_lines
from crystal_screen.llm.mixing import mix_sources, compute_source_rates
from crystal_screen.llm.personal_data import find_personal_data
from crystal_screen.llm.quality import fit_language_profiles, evaluate_quality
from crystal_screen.llm.simhash import find_near_duplicate_groups
from crystal_screen.llm.token_store import write_tokens
from crystal_screen.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from crystal_screen.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from crystal_screen.llm.vector_index import build_vector_index
from crystal_screen.storage import new_temp_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
QUERY_ID_INTERVAL = 50
_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the local path of the default tokenizer file, in ``tokenizer_dir`` or else ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out(n_folds: int) -> str:
    """Return a SQL predicate that is true for documents in the fold held out from training."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> 1)"


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the labels of all documents that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(f"NOT {is_held_out(TOXICITY_FOLDS)}"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main PII types."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans_expr = f"filter(spans, s -> s.kind IN {_PII_TYPES})"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{pii_type}'))) AS n_{pii_type}"
            for pii_type in _PII_TYPES
        ),
        f"sha2({format_spans(base_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return write_tokens(
        docs, new_temp_path(spark, "tokens"), get_tokenizer_path(), EOS_TOKEN_ID
    ).checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{is_held_out(TOXICITY_FOLDS)} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its host's rank."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and distance from its language profile."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_language_profiles(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, or one character for short lines."""
    deduplicated = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(transform(removed_lines, n -> string(n)), ',') AS removed_lines",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, sampling each source in proportion to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_source_rates(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained with a fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out_expr = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_class_model(docs.filter(f"NOT {held_out_expr}"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbors of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_vector_index(vectors, new_temp_path(spark, "vector-index"))
    return index.search(vectors.filter(f"vec_id % {QUERY_ID_INTERVAL} = 0"))
