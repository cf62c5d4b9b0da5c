"""Test source mixing against hand-computed targets."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
)

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_records, words_in
from tillwatch.llm.mixing import (
    mix_sources,
    weights_by_source,
    permute,
    round_robin_weights,
)
from tillwatch.runtime import get_shared_dir

# Each word encodes its document ID and position. The sources have 2,000, 500 and 500 words.
ROWS = [
    (n, " ".join(f"{n}.{pos}" for pos in range(10)), source)
    for n, source in enumerate(["big"] * 200 + ["small"] * 50 + [None] * 50)
]
WEIGHTS = {"big": 2, "small": 5, None: 1}

# "small" would get 2,250 of the 3,600 words but is capped at two epochs; the others share the rest.
TARGETS = {"big": 2_600 * 2 / 3, "small": 1_000, None: 2_600 / 3}


def build_mix_plan(corpus, seed=0):
    size_options = {"block_words": 7, "shard_blocks": 40}
    return mix_sources(
        corpus, weights_by_source(WEIGHTS), 1.2, max_epochs=2, seed=seed, **size_options
    )


def get_scratch_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each of the session's shuffle and checkpoint files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for directory in [*local_dirs, get_shared_dir(spark).removeprefix("file:")]:
        for file in filter(Path.is_file, Path(directory).rglob("*")):
            # Spark removes the files of earlier jobs in the background.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().toArrow()


def test_permute_is_bijective_and_key_dependent(spark):
    count, index = col("id"), col("index")
    indices_df = spark.range(1, 40).withColumn(
        "index", explode(sequence(lit(0), count - 1))
    )
    permuted = collect_rows(
        indices_df.select(
            count, index, *[permute(index, count, lit(k)) for k in (1, 2)]
        )
    )
    for column in (2, 3):
        assert {(row[0], row[column]) for row in permuted} == {
            row[:2] for row in permuted
        }
        assert sum(row[column] == row[column - 1] for row in permuted) < 0.1 * len(
            permuted
        )


def test_sampled_word_counts_match_source_targets(usage):
    words_by_source = Counter()
    for row in collect_records(usage):
        assert row["target"] == pytest.approx(TARGETS[row["source"]])
        epochs = int(row["target"] // row["source_size"])
        assert 10 * epochs <= row["taken"] <= min(10 * epochs + 10, 20)
        words_by_source[row["source"]] += row["taken"]
    assert words_by_source == {
        source: round(target) for source, target in TARGETS.items()
    }


def test_blocks_match_usage_and_shards_interleave_sources(mix, usage):
    blocks = collect_records(mix.blocks())
    shards = defaultdict(list)
    words = [
        tuple(map(int, word.split("."))) for block in blocks for word in block["words"]
    ]
    assert Counter(n for n, _ in words) == Counter(
        dict(collect_rows(usage.select(["doc_id", "taken"])))
    )
    assert max(Counter(words).values()) == 2
    assert sum(len(block["words"]) != 7 for block in blocks) <= 2 * len(WEIGHTS)

    for block in sorted(blocks, key=lambda block: block["slot"]):
        assert block["slot"] == len(shards[block["shard"]])
        shards[block["shard"]].append(block["source"])
    source_counts = [Counter(shards[shard_id]) for shard_id in range(10)]
    assert all(counts.total() == 40 and len(counts) == 3 for counts in source_counts)
    assert len({counts["big"] for counts in source_counts}) > 2


def test_usage_counts_only_words_included_in_blocks(mix):
    filtered_mix = replace(mix, corpus=mix.corpus.filter("source = 'small'"))
    totals_df = filtered_mix.usage().groupBy("source").sum("taken")
    assert_rows_equal(totals_df, [("big", 0), ("small", TARGETS["small"]), (None, 0)])


def test_mix_depends_on_seed_but_not_partitioning(spark, usage):
    reordered_df = documents(spark, ROWS[::-1]).repartition(3)
    assert_rows_equal(build_mix_plan(reordered_df).usage(), collect_rows(usage))
    assert set(collect_rows(build_mix_plan(reordered_df, seed=1).usage())) != set(
        collect_rows(usage)
    )


def test_whole_document_sampling_approximates_targets(mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.corpus.columns
    rows = collect_rows(mixed_df.select("doc_id", "text", "source"))
    assert set(rows) <= set(ROWS) and max(Counter(rows).values()) == 2
    words_by_source = {
        source: 10 * count for source, count in Counter(row[2] for row in rows).items()
    }
    assert words_by_source == pytest.approx(TARGETS, rel=0.1)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_sampled_twice_when_budget_allows(spark):
    rows = EDGE_CASE_ROWS + [(40, "a hot row", "a")] * 20
    mix = mix_sources(
        documents(spark, rows), round_robin_weights([3, 1, 2]), budget=9, max_epochs=2
    )
    word_counts = [(doc_id, len(words_in(text))) for doc_id, text, _ in rows]
    assert_rows_equal(
        mix.usage().select("doc_id", "size", "taken"),
        [(i, n, 2 * n) for i, n in word_counts],
    )
    non_blank_rows = [row for row in rows if words_in(row[1])]
    assert_rows_equal(
        mix.documents().select("doc_id", "text", "source"), non_blank_rows * 2
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_blocks_preserve_words_from_duplicate_rows_and_ids(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(None, "a hot row", "a")] * 20
        + [(None, "another one", None)] * 9
    )
    rows += [(10, "not quite hot", "b")] * 8
    mix = mix_sources(documents(spark, rows), round_robin_weights([1]), block_words=7)
    word_counts = Counter(
        word for block in collect_records(mix.blocks()) for word in block["words"]
    )
    assert word_counts == Counter(
        word for _, text, _ in rows for word in words_in(text)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("distinct", [400, 300])
def test_building_blocks_writes_text_to_disk_at_most_twice(spark, distinct):
    # Use hashes as words because they do not compress.
    words_expr = (
        "transform(sequence(1, 200), place -> sha2(concat(doc_id, '.', place), 256))"
    )
    corpus = spark.range(400).selectExpr(f"id % {distinct} AS doc_id", "'a' AS source")
    corpus = corpus.withColumn("text", array_join(expr(words_expr), " "))
    [(text_bytes,)] = collect_rows(corpus.select(F.sum(octet_length("text"))))

    existing_files = get_scratch_file_sizes(spark)
    usage = mix_sources(corpus, weights_by_source({"a": 1})).usage()
    assert [row["taken"] for row in collect_records(usage)] == [200] * 400
    bytes_written = sum(
        size
        for file, size in get_scratch_file_sizes(spark).items()
        if file not in existing_files
    )
    assert 0.9 < bytes_written / text_bytes < 2.2


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "left out", "b")]])
def test_usage_is_zero_without_eligible_words(spark, rows):
    usage = mix_sources(documents(spark, rows), weights_by_source({"a": 1})).usage()
    assert_rows_equal(
        usage.select("doc_id", "target", "taken"), [(row[0], 0.0, 0) for row in rows]
    )
