"""DataFrame transformations shared by the corpus operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from tillwatch import tuning
from tillwatch.operators.components import find_connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    create_scratch_dir,
    session_settings,
)

WORD = r"[^\x20\x09-\x0D]+"

# Maximum number of copies of one row that a single task generates.
_REPLICAS_PER_TASK = 10_000


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id as a string, so any tool can reproduce the split."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in shared scratch space, to allow column pruning."""
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    with session_settings(
        spark, tuning.FEW_PARTITIONS_SETTINGS if partition_by else {}
    ):
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def sample(df: DataFrame, key_col: str, max_rows: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` by hashing a unique column.

    Most rows are filtered before the shuffle; otherwise every partition would send its top rows
    to a single task.
    """
    key_hash = xxhash64(key_col)
    fraction = (2 * max_rows + 100) / max(total_rows, 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0. Large counts are split across tasks."""
    count = col(count_col)
    step = lit(_REPLICAS_PER_TASK)
    regular_df = df.filter(count.between(1, step)).withColumn(index_col, lit(0))
    hot_df = df.filter(count > step)
    hot_df = hot_df.withColumn(index_col, explode(sequence(lit(0), count - 1, step)))
    indices = sequence(index_col, least(col(index_col) + step, count) - 1)
    return regular_df.unionByName(hot_df.repartition(index_col)).withColumn(
        index_col, explode(indices)
    )


def row_digest(documents: DataFrame) -> Column:
    """Hash all columns, to distinguish different rows that share an id."""
    columns = [col(f"`{name}`").cast("string") for name in documents.columns]
    return xxhash64(*columns, *[column.isNull() for column in columns])


def repeat_documents(documents: DataFrame, repeat_counts: DataFrame) -> DataFrame:
    """Return each document the requested number of times, defaulting to once.

    ``repeat_counts`` has one row per ``doc_id`` and ``digest`` (see ``row_digest``). ``copies`` is
    the number of identical input rows, and ``times`` is the total number of rows to output.
    """
    repeat_counts, metrics = checkpoint_with_metrics(
        repeat_counts.select("doc_id", "digest", "copies", "times").filter(
            "times <> copies"
        ),
        repeated=count_if(col("copies") > 1),
    )
    join_keys = ["doc_id", "digest"]
    keyed_df = documents.select(
        "doc_id", row_digest(documents).alias("digest"), struct("*").alias("document")
    )
    joined_df = lookup_join(keyed_df, repeat_counts, join_keys, "left", size="copies")
    joined_df = joined_df.fillna(1, ["copies", "times"])
    copy_numbers = explode(sequence(lit(1), "times"))
    result_df = joined_df.filter("copies = 1 AND times > 0").withColumn(
        "number", copy_numbers
    )
    if metrics["repeated"]:
        deduplicated_df = joined_df.filter("copies > 1").dropDuplicates(join_keys)
        result_df = result_df.unionByName(
            replicate_rows(deduplicated_df, "times", "number")
        )
    return result_df.select("document.*")


def assign_block_pairs(
    df: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Distribute the pairwise comparisons of skewed groups across tasks, preserving every pair.

    Each group is hash-partitioned on ``node`` into blocks of about ``block_rows`` rows. A row gets
    a ``block`` and is replicated to every block pair (``low``, ``high``) that includes its block,
    including the self-pair. A group that fits in one block has only the pair (0, 0).
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_members"))
    skewed_groups = group_sizes.filter(col("_members") > block_rows)
    num_blocks = coalesce(ceil(col("_members") / block_rows), lit(1))
    return (
        lookup_join(df, skewed_groups, keys, "left", size="_members")
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("_partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "_partner"), "high": greatest("block", "_partner")}
        )
        .drop("_members", "_partner")
    )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root``, ``component_id`` and ``component_size``.

    A ``node`` represents ``members`` rows whose smallest id is ``least_id``. Each row of ``edges``
    connects ``node`` to ``other``. Unlike the component id, the root is never null or ambiguous.
    """
    rooted_df = nodes.join(find_connected_components(edges), "node", "left")
    rooted_df = checkpoint(
        rooted_df.withColumn("root", coalesce("other", "node")).drop("other")
    )
    components = rooted_df.groupBy("root").agg(
        F.min("least_id").alias("component_id"),
        F.sum("members").alias("component_size"),
        F.count("*").alias("_nodes"),
    )
    labelled_df = lookup_join(
        rooted_df, components.filter("_nodes > 1"), ["root"], "left", size="_nodes"
    )
    return labelled_df.drop("_nodes").withColumns(
        {
            "component_id": coalesce("component_id", "least_id"),
            "component_size": coalesce("component_size", "members"),
        }
    )
