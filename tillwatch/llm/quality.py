"""Text quality scoring with weak supervision, using built-in Spark expressions.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximization (Dawid and
Skene, 1979) estimates each rule's accuracy on good and bad texts from the agreement between rules.
A text's probability of being good combines all its votes, so one unreliable rule cannot reject it.
Spark counts the texts per vote pattern, and only those counts are collected to the driver.

Texts have unrelated defects, and a single model would learn only the most common one. Each defect
therefore has its own rules and label model, and quality is the probability of having no defect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    tanh,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm import frames
from tillwatch.runtime import checkpoint, collect_small

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par au sur
    el y los del se las por con no una su para es al lo
""".split()

# Priors for rule accuracy and the fraction of good texts, and their weight as a pseudo-count.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_TEXTS = 10
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes by thresholding a SQL expression over the text statistics.

    Votes good at or beyond ``good`` and bad at or beyond ``bad``. Abstains between them or on null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        defect_score = (expr(self.measure) - self.good) / (self.bad - self.good)
        return (
            when(defect_score <= 0, GOOD)
            .when(defect_score >= 1, BAD)
            .otherwise(ABSTAIN)
        )


_NON_LETTERS_RULE = LabelingFunction(
    "non_letters", "try_divide(n_non_letters, word_chars)", good=0.07, bad=0.1
)
_STOP_WORDS_RULE = LabelingFunction(
    "stop_words", "try_divide(n_stop_words, n_words)", good=0.12, bad=0.08
)

RULES_BY_DEFECT = {
    "clutter": (
        LabelingFunction(
            "symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1
        ),
        _NON_LETTERS_RULE,
        _STOP_WORDS_RULE,
    ),
    "shouting": (
        LabelingFunction(
            "capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3
        ),
        LabelingFunction(
            "exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.15
        ),
        LabelingFunction(
            "lower_case",
            "try_divide(n_non_letters + n_capitals, word_chars)",
            good=0.2,
            bad=0.5,
        ),
    ),
    "repetition": (
        LabelingFunction(
            "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4
        ),
        LabelingFunction(
            "repeated_lines", "try_divide(n_dup_lines, n_lines - 1)", good=0.1, bad=0.3
        ),
        LabelingFunction(
            "vocabulary",
            "try_divide(ln(n_distinct_words), ln(n_words))",
            good=0.85,
            bad=0.75,
        ),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    # Per rule: (accuracy on good texts, accuracy on bad texts).
    accuracies: Sequence[tuple[float, float]]

    @classmethod
    def fit(cls, pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
        """Fit the model by expectation-maximization on the text counts per vote pattern."""
        model = cls(_PRIOR_GOOD_SHARE, [(_PRIOR_ACCURACY, _PRIOR_ACCURACY)] * n_rules)
        posteriors = dict.fromkeys(sorted(pattern_counts), math.inf)
        for _ in range(_MAX_ITERATIONS):
            previous, posteriors = posteriors, {
                votes: model.probability(votes) for votes in posteriors
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < _TOLERANCE
                for votes in posteriors
            ):
                break
            good_counts = {
                votes: pattern_counts[votes] * posterior
                for votes, posterior in posteriors.items()
            }
            bad_counts = {
                votes: pattern_counts[votes] - good_counts[votes]
                for votes in posteriors
            }
            model = cls(
                _smoothed_rate(
                    sum(good_counts.values()),
                    sum(bad_counts.values()),
                    _PRIOR_GOOD_SHARE,
                ),
                [
                    (
                        _estimate_accuracy(good_counts, i, GOOD),
                        _estimate_accuracy(bad_counts, i, BAD),
                    )
                    for i in range(n_rules)
                ],
            )
        return model

    def probability(self, votes: Votes) -> float:
        evidence = sum(weights[vote] for weights, vote in zip(self._evidence(), votes))
        return (1 + math.tanh((self._prior_odds() + evidence) / 2)) / 2

    def probability_of(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a text is good, as a Spark expression."""
        log_odds = lit(self._prior_odds())
        for weights, vote in zip(self._evidence(), votes):
            log_odds += get(
                lit([weights[BAD], weights[ABSTAIN], weights[GOOD]]), vote - BAD
            )
        return (1 + tanh(log_odds / 2)) / 2

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weights, clipped so a vote never favors the opposite label."""
        return [
            {
                GOOD: max(math.log(good_accuracy / (1 - bad_accuracy)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - good_accuracy) / bad_accuracy), 0.0),
            }
            for good_accuracy, bad_accuracy in self.accuracies
        ]


def assess_quality(
    documents: DataFrame,
    defect_rules: Mapping[str, Sequence[LabelingFunction]] = RULES_BY_DEFECT,
    min_probability: float = 0.5,
) -> tuple[DataFrame, dict[str, LabelModel]]:
    """Return each row's ``doc_id``, statistics, ``quality`` and ``kept`` flag, plus the fitted models.

    Texts that are too short or mostly repetition are flagged ``base_failed``. They are never kept,
    but their votes are used to fit the models. This includes null and empty texts, whose statistics
    are all 0. Duplicate rows are each counted and returned. Empty input leaves the models at their
    priors.
    """
    statistics = inline(array(compute_text_statistics(col("text"))))
    stats_df = checkpoint(documents.select("doc_id", statistics))
    votes = {
        defect: [rule.vote() for rule in rules]
        for defect, rules in defect_rules.items()
    }
    vote_structs = [
        struct(lit(defect), array(*vote_cols)) for defect, vote_cols in votes.items()
    ]
    counts_df = (
        stats_df.select(explode(array(*vote_structs)).alias("ballot"))
        .groupBy("ballot")
        .count()
    )
    pattern_counts: dict[str, dict[Votes, int]] = {
        defect: {} for defect in defect_rules
    }
    for (defect, pattern), count in collect_small(counts_df, "patterns of votes"):
        pattern_counts[defect][tuple(pattern)] = count
    models = {
        defect: LabelModel.fit(pattern_counts[defect], len(rules))
        for defect, rules in defect_rules.items()
    }

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    quality = math.prod(
        model.probability_of(votes[defect]) for defect, model in models.items()
    )
    passes_filter = ~base_failed & (quality >= min_probability)
    return (
        stats_df.withColumns(
            {"base_failed": base_failed, "kept": passes_filter, "quality": quality}
        ),
        models,
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the labeling functions, computed independently per row."""
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(frames.WORD))
    return zip_with(array(frames.split_words(text)), array(lines), build_statistics)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated trigram, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so trigrams are first sorted as a 32-bit hash packed with
    their start index. Only those with matching hashes are then compared exactly.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(3)))

    sort_keys = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _filter_duplicate_prefixes(sort_keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicate_prefixes(
        transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    return _evaluate_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """The items of an array whose leading part occurs more than once."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_prefix(item: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(item) == prev_prefix) | (get_prefix(item) == next_prefix)

        return F.filter(sorted_items, has_duplicate_prefix)

    return _evaluate_once(sort_array(items), filter_sorted)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]


def _estimate_accuracy(
    pattern_counts: Mapping[Votes, float], rule_index: int, label: int
) -> float:
    n_correct = sum(
        count for votes, count in pattern_counts.items() if votes[rule_index] == label
    )
    n_incorrect = sum(
        count for votes, count in pattern_counts.items() if votes[rule_index] == -label
    )
    return _smoothed_rate(n_correct, n_incorrect, _PRIOR_ACCURACY)


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + prior * _PRIOR_TEXTS) / (successes + failures + _PRIOR_TEXTS)
