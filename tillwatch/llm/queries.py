"""Corpus queries with production settings, each taking a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    format_string,
    size,
)

from tillwatch.llm import frames, mixing, pseudonyms, quality, simhash, url_filter
from tillwatch.llm.lm_scoring import score_documents
from tillwatch.llm.packing import Packer, chunk_documents
from tillwatch.llm.pivot_index import PivotIndex
from tillwatch.llm.token_store import TokenStore, write_tokens
from tillwatch.llm.tokens import Encoder
from tillwatch.llm.toxicity import ToxicityModel, fit_toxicity
from tillwatch.runtime import resolve_output_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

SEQUENCE_TOKENS = 1_024
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
TOXICITY_THRESHOLD = 0.3

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.tillwatch.llm.pseudonymSecret"
_DEMO_KEY = "public key for trial runs"

# Each rule is (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_mix(documents: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the corpus word count, with source weights 3, 1, 2 and at most two epochs."""
    weights = mixing.round_robin_weights([3, 1, 2])
    return mixing.mix_sources(documents, weights, budget=1.5, max_epochs=2)


def build_document_chunks(documents: DataFrame) -> DataFrame:
    return chunk_documents(
        documents, Encoder.load(PACKING_TOKENIZER, end_id=2), SEQUENCE_TOKENS
    )


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels in one of four folds for evaluation."""
    return fit_toxicity(documents, labels.filter(~_is_held_out(folds=4)))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if key is None:
        logging.getLogger(__name__).warning(
            "Set %s, or anyone can undo pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return (_DEMO_KEY if key is None else key).encode()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = build_document_chunks(read_table(spark, data_dir, "documents"))
    return Packer(SEQUENCE_TOKENS).pack(chunks.drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(documents, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def stored_tokens(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back via the index and checksum it."""
    output_dir = resolve_output_dir(spark, output)
    encoder = Encoder.load(STORE_TOKENIZER, end_id=1)
    written_store = write_tokens(
        read_table(spark, data_dir, "documents"), encoder, output_dir
    )
    store = TokenStore.open(written_store.folder)
    documents = store.lookup(store.keys(spark))
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix uses from each document, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", _is_held_out(folds=4), "score", predicted
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, component id and ``kept`` flag."""
    return PivotIndex(threshold=0.9).near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and ``kept`` flag."""
    scores, _ = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return scores


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII values replaced."""
    texts = pseudonyms.audit_pseudonymization(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    kinds = array_join(array_sort(array_distinct("kinds")), ",").alias("kinds")
    return texts.select("doc_id", "text", size("kinds").alias("n_replaced"), kinds)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the word unigram and attention models."""
    documents = read_table(spark, data_dir, "documents")
    encoder = Encoder.load(SCORING_TOKENIZER)
    scores, _ = score_documents(documents, encoder, _is_held_out(folds=7))
    return scores


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched pages are allowed."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    return url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def _is_held_out(folds: int) -> Column:
    return frames.assign_fold("doc_id", folds).eqNullSafe(2).alias("held_out")
