"""Mix sources to target weights at block level, using built-in Spark expressions.

1. Each source's documents are concatenated in pseudorandom order and split into fixed-length
   blocks. Words serve as the tokens here.
2. Every slot of an output shard samples a source, so a shard's counts are multinomial. Draws over a
   source's quota are dropped, and one final shard fills the quotas of undersampled sources.
3. A source's n-th draw is mapped through a keyed permutation of its block indexes. The permutation
   changes each epoch, and blocks are sampled without replacement within an epoch.
4. The draws are joined to the blocks by index.

A source's last draw is truncated to match its target word count exactly. The output depends only on
the seed and the row contents, never on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch import tuning
from tillwatch.llm import frames
from tillwatch.operators.joins import lookup_join, broadcast_if_small
from tillwatch.operators.running import with_running_total
from tillwatch.runtime import checkpoint, checkpoint_with_metrics

_SHUFFLE_ROUNDS = 40
_SHARDS_PER_LANE = 1_024
_DRAWS_PER_TASK, _MAX_TASKS = 32_768, 20_000


@dataclass(frozen=True)
class Mix:
    """A mixing plan held in narrow tables. Text is shuffled only when a result is requested."""

    corpus: DataFrame
    block_words: int
    # One row per source: weight, source_size and target.
    sources: DataFrame
    # One row per document: size and starting word offset within its source.
    layout: DataFrame
    # One row per output shard and slot: the sampled source_id and block, and the length used.
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``.

        This builds the blocks and counts the words they actually contain.
        """
        report_cols = ["doc_id", "size", "source_size", "target"]
        spans_sql = (
            "transform(spans, s -> struct(s.offset AS offset, size(s.words) AS held))"
        )
        blocks = self._filled().withColumns(
            {"length": F.size("words"), "spans": expr(spans_sql)}
        )
        span_sizes = blocks.select("source_id", "block", "length", inline("spans"))
        words_taken = expr(
            "sum(greatest(least(held, length - greatest(offset, 0)), 0))"
        )
        joined_df = self._pieces().join(
            span_sizes, ["source_id", "block", "offset"], "left"
        )
        usage_df = joined_df.groupBy(*report_cols, "source", "start").agg(
            words_taken.alias("taken")
        )
        empty_docs = self.layout.filter("size = 0").withColumn("taken", col("size"))
        output_cols = [*report_cols, "taken", "source"]
        return usage_df.select(*output_cols).unionByName(
            empty_docs.select(*output_cols)
        )

    def blocks(self) -> DataFrame:
        """Return the sampled block's ``source`` and ``words`` for each ``shard`` and ``slot``."""
        return self._filled().select("shard", "slot", "source", "block", "words")

    def documents(self) -> DataFrame:
        """Return the mix as whole corpus rows, for steps that need untruncated text.

        A document is emitted once each time its middle word is sampled, so sources meet their
        targets on average rather than exactly.
        """
        midpoint = expr("start + size DIV 2")
        midpoints_df = self.layout.filter("size > 0").withColumns(
            {
                "block": _div(midpoint, self.block_words),
                "place": midpoint % self.block_words,
            }
        )
        sampled_df = midpoints_df.join(self.draws, ["source_id", "block"]).filter(
            "place < length"
        )
        keys = ["doc_id", "digest", "copies"]
        combined_df = sampled_df.select(*keys, "place").unionByName(
            self.layout.select(*keys), True
        )
        repeat_counts = combined_df.groupBy(*keys).agg(F.count("place").alias("times"))
        return frames.repeat_documents(self.corpus, repeat_counts)

    def _filled(self) -> DataFrame:
        """Return each draw with its ``words`` and its block's ``spans`` (one per document)."""
        skipped_words = greatest(-col("offset"), lit(0))
        max_words = self.block_words - greatest("offset", lit(0))
        span = F.slice("words", (skipped_words + 1).cast("int"), max_words.cast("int"))
        # Shuffle spans as strings, which are far smaller than arrays. One repartition serves both
        # the aggregation and the join.
        blocks = (
            self._pieces(
                self._located().withColumn("words", frames.split_words("text"))
            )
            .select(
                "source",
                "source_id",
                "block",
                "offset",
                concat_ws(" ", span).alias("text"),
            )
            .repartition("source_id", "block")
            .groupBy("source_id", "block", "source")
            .agg(sort_array(collect_list(struct("offset", "text"))).alias("spans"))
        )
        spans_sql = "transform(spans, s -> struct(s.offset AS offset, split(s.text, ' ') AS words))"
        words = F.slice(flatten("spans.words"), 1, col("length").cast("int"))
        # Without the hint, Spark would broadcast all draws or sort the blocks with their text.
        joined_df = blocks.join(self.draws.hint("shuffle_hash"), ["source_id", "block"])
        return joined_df.withColumn("spans", expr(spans_sql)).withColumn("words", words)

    def _located(self) -> DataFrame:
        """Join each document's ``text`` to the layout.

        Deduplication and the join share a single shuffle of the text. Hot keys, which have too
        many copies for one task, are joined separately.
        """
        # Null ids compare equal in a struct. Unlike ``<=>``, this lets the join reuse the shuffle.
        join_key = struct("doc_id", frames.row_digest(self.corpus).alias("digest"))
        texts = self.corpus.select(join_key.alias("key"), "text")
        keyed_layout = self.layout.withColumn("key", struct("doc_id", "digest"))
        is_hot = col("copies") > tuning.HOT_GROUP_ROWS.of(keyed_layout)
        joined_df = keyed_layout.filter(~is_hot).join(
            texts.dropDuplicates(["key"]), "key"
        )
        hot_df = keyed_layout.filter(is_hot)
        if hot_df.isEmpty():
            return joined_df
        hot_texts = lookup_join(
            texts, hot_df.groupBy("key").count(), ["key"], size="count"
        )
        hot_joined_df = lookup_join(
            hot_df, hot_texts.dropDuplicates(["key"]), ["key"], size="count"
        )
        return joined_df.unionByName(hot_joined_df.drop("count"))

    def _pieces(self, layout: DataFrame | None = None) -> DataFrame:
        """Explode documents to one row per overlapping ``block``, with the ``offset`` from it."""
        bounds = [col("start"), col("start") + col("size") - 1]
        block_ids = sequence(*[_div(bound, self.block_words) for bound in bounds])
        pieces = (
            (layout or self.layout)
            .filter("size > 0")
            .withColumn("block", explode(block_ids))
        )
        return pieces.withColumn(
            "offset", col("start") - col("block") * self.block_words
        )


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    source = col("source")
    cases = [when(source.eqNullSafe(name), weight) for name, weight in weights.items()]
    return coalesce(*cases, lit(0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with null last."""
    return get(lit(list(weights)), col("source_id") % len(weights))


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus's words from ``doc_id``, ``source`` and ``text``.

    The budget is allocated by weight. Each source is capped at ``max_epochs`` times its word count;
    the excess is redistributed to the others, or dropped if all are capped. Null is a valid source.
    Text that is null or has no words is never sampled. Duplicate rows count as separate documents,
    and ids may be null or non-unique. An empty corpus yields an empty mix.
    """
    size = F.size(frames.split_words("text")).cast("long").alias("size")
    digest = frames.row_digest(documents).alias("digest")
    doc_sizes = checkpoint(
        documents.select("doc_id", digest, "source", size)
        .groupBy("doc_id", "digest", "source", "size")
        .agg(F.count("*").alias("copies"))
    )
    sources, metrics = checkpoint_with_metrics(
        _with_quotas(
            _compute_targets(doc_sizes, weight, budget, max_epochs),
            max_epochs,
            block_words,
        ),
        slots=F.max(col("first_ticket") + col("quota")),
        last_source=F.max("source_id"),
    )
    num_slots = metrics["slots"] or 0
    num_sources = (metrics["last_source"] or 0) + 1
    slot_counts = _allocate_shard_slots(
        sources, num_sources, num_slots, shard_blocks, seed
    )
    draws = _generate_draws(slot_counts, sources, num_slots, block_words, seed)
    return Mix(
        documents,
        block_words,
        sources,
        checkpoint(_build_document_layout(doc_sizes, sources, seed)),
        draws,
    )


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of 0 .. count - 1, with no lookup table or sort.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - position, count)
        swap_hash = xxhash64(key, round_number, greatest(position, partner))
        return when(swap_hash < 0, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _compute_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count with the water-filling algorithm."""
    by_name = Window.orderBy(asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(
            expr("sum(size * copies) AS source_size"), expr("sum(copies) AS documents")
        )
        .withColumn("source_id", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    by_saturation = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_id"
    )
    preceding_window = by_saturation.rowsBetween(Window.unboundedPreceding, -1)
    by_saturation_desc = Window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source_id")
    )
    budget_words = F.sum("source_size").over(global_window) * float(budget)
    remaining_words = budget_words - coalesce(F.sum(cap).over(preceding_window), lit(0))
    # Words per unit of weight if only the preceding sources are capped. The maximum level applies.
    level = try_divide(remaining_words, F.sum("weight").over(by_saturation_desc))
    allocation = col("weight") * coalesce(F.max("level").over(global_window), lit(0))
    levels_df = sources.withColumn("level", level)
    return levels_df.withColumn("target", least(cap, allocation)).drop("level")


def _with_quotas(sources: DataFrame, max_epochs: float, block_words: int) -> DataFrame:
    """Add the integer target (``words``), the ``quota`` of draws, and a ticket range that long."""
    size = greatest("source_size", lit(1))
    words = col("words")
    num_blocks = _div(size + block_words - 1, block_words)
    quota = _div(words, size) * num_blocks + _div(
        words % size + block_words - 1, block_words
    )
    target_words = least(
        F.round("target"), floor(col("source_size") * max_epochs)
    ).cast("long")
    first_ticket = F.sum("quota").over(Window.orderBy("source_id")) - col("quota")
    return (
        sources.withColumn("words", target_words)
        .withColumns({"blocks": num_blocks, "quota": quota})
        .withColumn("first_ticket", first_ticket)
    )


def _build_document_layout(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    source_stats = sources.select(
        "source", "source_id", "source_size", "target", "documents"
    )
    df = frames.replicate_rows(doc_sizes, "copies", "copy")
    df = lookup_join(df, source_stats, ["source"], size="documents")
    rank = xxhash64(lit(seed), "doc_id", "digest", "copy")
    df = df.withColumns({"lane": pmod(rank, ceil(sqrt("documents"))), "rank": rank})
    order_cols = ["rank", "doc_id", "digest", "copy"]
    layout = with_running_total(
        df, col("size"), "start", ["source_id"], "lane", order_cols
    )
    return layout.drop("lane", "rank", "copy", "documents")


def _allocate_shard_slots(
    sources: DataFrame, num_sources: int, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the slot count and the index of the ``first`` draw for each shard and source."""
    # Bucket the ticket ranges into cells, so an equi-join can find the source that owns a ticket.
    tickets_per_cell = num_slots // num_sources + 1
    end = col("first_ticket") + col("quota")
    cells = sequence(
        _div(col("first_ticket"), tickets_per_cell), _div(end - 1, tickets_per_cell)
    )
    active_sources = sources.filter("quota > 0")
    ticket_ranges, _ = broadcast_if_small(
        active_sources.select(
            "source_id", "first_ticket", "quota", explode(cells).alias("cell")
        )
    )
    ticket = pmod(xxhash64(lit(seed), "id"), lit(max(num_slots, 1)))
    sampled_counts = (
        sources.sparkSession.range(num_slots)
        .withColumn("cell", _div(ticket, tickets_per_cell))
        .join(ticket_ranges, "cell")
        .filter(ticket.between(col("first_ticket"), end - 1))
        .groupBy(_div(col("id"), shard_blocks).alias("shard"), "source_id")
        .count()
    )
    final_shard = active_sources.select(
        lit(math.ceil(num_slots / shard_blocks)), "source_id", "quota"
    )
    counts = sampled_counts.union(final_shard).withColumn(
        "lane", _div(col("shard"), _SHARDS_PER_LANE)
    )
    return with_running_total(
        counts, col("count"), "first", ["source_id"], "lane", ["shard"]
    )


def _generate_draws(
    slot_counts: DataFrame,
    sources: DataFrame,
    num_slots: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    source_stats = sources.select(
        "source_id", "source_size", "words", "blocks", "quota"
    )
    allocations = lookup_join(
        slot_counts, source_stats, ["source_id"], size="quota"
    ).filter("first < quota")
    draw_indices = expr("explode(sequence(first, least(first + count, quota) - 1))")
    size = col("source_size")
    epoch = expr("draw DIV blocks")
    index = expr("draw % blocks")
    # A source's last block may be partial. Keep it last so the word count before any draw is known.
    full_blocks = _div(size, block_words)
    permuted_index = permute(
        index, full_blocks, xxhash64(lit(seed), "source_id", epoch)
    )
    remaining_words = least(size, col("words") - epoch * size) - index * block_words
    sort_key = xxhash64(lit(seed), "source_id", "draw")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "source_id", "draw")
    # Spark would size partitions by the few count rows, not the many draws they explode into.
    num_partitions = min(num_slots // _DRAWS_PER_TASK + 1, _MAX_TASKS)
    return (
        allocations.repartition(num_partitions, "shard")
        .withColumn("draw", draw_indices)
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "source_id",
            when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
            least(lit(block_words), remaining_words).alias("length"),
        )
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
