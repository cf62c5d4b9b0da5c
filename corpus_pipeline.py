"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, nvl2

from tillwatch.llm import pseudonyms, queries, simhash
from tillwatch.llm.packing import Packer
from tillwatch.runtime import resolve_output_dir
from tillwatch.storage.location import Location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels table and drop the documents it flags.

    Null and empty texts are scored at the model's base rate.
    """
    model = queries.train_toxicity(docs, queries.read_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Also deduplicates identical rows and blank texts."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``, preserving all rows and nulls."""
    masked_df = pseudonyms.pseudonymize(docs, queries.get_pseudonym_key(spark))
    n_chars = nvl2("n_chars", coalesce(length("text"), "n_chars"), "n_chars")
    return (
        masked_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to two times, keeping its ID. Drops blank documents."""
    return queries.plan_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token IDs and sequence offsets for ``assemble_sequences``."""
    return Packer(queries.SEQUENCE_TOKENS).pack(queries.build_document_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back.

    Results are written under ``output``, which defaults to the shared directory. Rerunning with the
    same output after a failure resumes after the last completed stage. Use a new output directory
    whenever the input changes.
    """
    output_dir = Location(spark, resolve_output_dir(spark, output))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = [
            output_dir / name / attempt for attempt in (output_dir / name).names()
        ]
        if not (attempts and (attempts[-1] / "_SUCCESS").exists()):
            attempts.append(output_dir / name / f"attempt-{len(attempts):04d}")
            stage(spark, docs, sf_dir).write.parquet(attempts[-1].uri)
        docs = spark.read.parquet(attempts[-1].uri)
    return docs
