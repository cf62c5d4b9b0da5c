"""URL allowlist and blocklist filtering for any number of rules, using built-in Spark expressions.

A rule is an expression such as ``example.com/en/``. Each URL is expanded into its candidate
expressions, which turns prefix and suffix matching into an equi-join. The join key is the first
four bytes of an expression's SHA-256, and matches are verified against the full digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillwatch.functions.values import lower_ascii
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

# Longer rules are rejected, which bounds the distinct label counts, path depths and path lengths.
MAX_RULE_LENGTH = 2_048

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"^.*@|\.?(:[0-9]*)?\z"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame for ``apply_url_rules`` from a few (verdict, host, path) tuples."""
    rule_structs = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_structs.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_rules))


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules_df`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's; a null or empty path matches any path. The
    longest rule wins, with ties going to block rules and then to the longer host. If none matches,
    ``rule`` is null and the verdict is ``default``. A malformed rule raises an error, since
    ignoring it could let blocked pages through.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    ``bare_hosts`` also strips any username, port or trailing dot. A URL that is null or lacks
    ``://`` has an empty host and path. Duplicate rows and null IDs are evaluated like any other.
    """
    rules_df, rule_metrics = _prepare_rules(rules_df)
    url = coalesce("url", lit(""))
    host = lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    if bare_hosts:
        host = regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "")
    urls_df = checkpoint(
        pages_df.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            "url",
            host.alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
    )
    expressions_df = (
        urls_df.withColumn("suffix", explode(_host_suffixes(rule_metrics["labels"])))
        .withColumn(
            "start",
            explode(_path_prefixes(rule_metrics["depths"], rule_metrics["lengths"])),
        )
        .select("row", _digest(concat("suffix", "start")).alias("digest"))
    )

    # One row per hash prefix lets a hot key, such as that of "com/", be broadcast or salted.
    hash_prefix = substring("digest", 1, prefix_bytes).alias("prefix")
    ranked_rule = struct(F.length("rule"), "verdict", "host_length", "rule", "digest")
    candidates_df = rules_df.groupBy(hash_prefix).agg(
        collect_list(ranked_rule).alias("candidates")
    )
    matches_df = lookup_join(
        expressions_df.select("*", hash_prefix), candidates_df, ["prefix"]
    )
    verified_rules = F.filter(
        "candidates", lambda rule: rule["digest"] == col("digest")
    )
    best_matches_df = matches_df.groupBy("row").agg(
        F.max(array_max(verified_rules)).alias("winner")
    )

    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined_df = urls_df.join(best_matches_df, "row", "left")
    return joined_df.select("page_id", "host", "path", "winner.rule", verdict, "url")


def _prepare_rules(rules_df: DataFrame) -> tuple[DataFrame, dict]:
    """Validate, deduplicate and hash rules, and collect label counts, path depths and lengths."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike(r"^[^/]+\z")
        & ((path == "") | path.startswith("/"))
        & (F.length(host) + F.length(path) <= MAX_RULE_LENGTH)
    )
    deduplicated_df = rules_df.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict"),
        count_if(~is_valid.eqNullSafe(True)).alias("faults"),
    )
    all_valid = col("faults") == 0
    is_directory = col("path").endswith("/")
    checkpointed_df, metrics = checkpoint_with_metrics(
        deduplicated_df,
        faults=F.sum("faults"),
        labels=collect_set(when(all_valid, regexp_count("host", lit(r"\.")) + 1)),
        depths=collect_set(
            when(all_valid & is_directory, regexp_count("path", lit("/")))
        ),
        lengths=collect_set(when(all_valid & ~is_directory, F.length("path"))),
    )
    if metrics["faults"]:
        raise ValueError(
            f"{metrics['faults']} URL rules lack a proper verdict, host or path"
        )
    rule = concat("host", "path")
    columns = {"rule": rule, "digest": _digest(rule), "host_length": F.length("host")}
    return checkpointed_df.withColumns(columns), metrics


def _host_suffixes(label_counts: list[int]) -> Column:
    suffixes = transform(
        _sorted_int_array(label_counts),
        lambda count: _substring_index("host", ".", -count),
    )
    return array_distinct(suffixes)


def _path_prefixes(depths: list[int], lengths: list[int]) -> Column:
    """Return the path's prefixes at each directory depth or character length used by a rule."""
    dir_prefixes = transform(
        _sorted_int_array(depths),
        lambda n: concat(_substring_index("path", "/", n), lit("/")),
    )
    char_prefixes = transform(
        _sorted_int_array(lengths), lambda length: left("path", length)
    )
    prefixes = array_union(dir_prefixes, char_prefixes)
    return F.filter(prefixes, lambda prefix: col("path").startswith(prefix))


def _substring_index(column: str, separator: str, count: Column) -> Column:
    return call_function("substring_index", col(column), lit(separator), count)


def _sorted_int_array(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))
