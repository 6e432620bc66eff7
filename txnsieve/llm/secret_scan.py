"""Credential detection in text, using only built-in Spark functions.

Three regexes detect secrets with a known format. In addition, every long token is scored by two
character-level Markov chains, one trained on random strings and one on ordinary identifiers, and is
reported if it is far more likely under the first.

Edge cases:
    - Null or empty text has no spans. Positions are zero-based code point offsets, and ends are exclusive.
    - A span covers the full match, so an assignment's span runs from its name to the end of its value.
    - Spans of different kinds may overlap. Spans with the same start follow the order of `SECRET_KINDS`.
    - Samples with a null text or label are ignored. A model missing either class flags no tokens.
    - `find_secret_spans` is a column function: every row, including duplicates, gets its own spans, empty
      input gives empty output, and other columns are ignored.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    instr,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from txnsieve.llm.sampling import sample_per_label


class SecretPattern(NamedTuple):
    """A regex whose match is a secret if the value in capture group `group` has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


KNOWN_SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", 0, 20),
    "hex": SecretPattern("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

SAMPLES_PER_CLASS = 20_000
# Minimum log-likelihood ratio, in bits, to flag a token as random: about 4,000 to 1.
MIN_LOG_ODDS = 12.0

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_PATTERN = SecretPattern("[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)
# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_CHAR_CLASS_BY_STATE = [
    "",
    *[char_class for char_class in _CHAR_CLASSES for _ in char_class],
]
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 ratios of random to ordinary transition probabilities, indexed by `prev_state * _NUM_STATES + next_state`."""

    log_ratios: tuple[float, ...]

    def log_odds(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits; a positive value means it looks random."""
        lookup_table = split(
            lit(" ".join(f"{ratio:.4f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + get(lookup_table, index),
        )


def fit_randomness_model(
    samples: DataFrame, samples_per_class: int = SAMPLES_PER_CLASS
) -> RandomnessModel:
    """Fit both Markov chains, each on at most `samples_per_class` distinct (`text`, `is_random`) rows."""
    training_df = sample_per_label(
        samples.select(col("is_random").alias("label"), "text"), samples_per_class
    )
    transitions = training_df.select(
        "label", explode(_transition_indices(col("text"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for label, transition, count in (
        transitions.filter(col("step") % _NUM_STATES > 0)
        .groupBy("label", "step")
        .count()
        .collect()
    ):
        counts[label][transition] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _NUM_STATES**2)
    prob_pairs = zip(
        _smoothed_probabilities(counts[True]), _smoothed_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(
            math.log2(random_prob / ordinary_prob)
            for random_prob, ordinary_prob in prob_pairs
        )
    )


def find_secret_spans(
    text: Column, model: RandomnessModel, min_log_odds: float = MIN_LOG_ODDS
) -> Column:
    """Return all secrets in the full text as an array of (`kind`, `start`, `end`) structs, sorted by start."""
    text = coalesce(text, lit(""))
    matches_by_kind = [
        _find_matches(text, secret_pattern)
        for secret_pattern in KNOWN_SECRET_PATTERNS.values()
    ]
    matches_by_kind.append(
        F.filter(
            _find_matches(text, _TOKEN_PATTERN),
            lambda match: model.log_odds(match["value"]) >= min_log_odds,
        )
    )

    def make_sort_key(rank: int) -> Callable[[Column], Column]:
        return lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        *[
            transform(matches, make_sort_key(rank))
            for rank, matches in enumerate(matches_by_kind)
        ]
    )
    return transform(sort_array(spans), resolve_kind)


def _smoothed_probabilities(counts: Counter) -> list[float]:
    """Return character transition probabilities, interpolated with character-class transition probabilities.

    Smoothing prevents a letter pair missing from the training data, such as one in a foreign word, from
    looking as unlikely as a case change or a digit inside a word.
    """
    state_totals = Counter()
    class_totals = Counter()
    class_transition_counts = Counter()
    for transition, count in counts.items():
        prev_state, next_state = divmod(transition, _NUM_STATES)
        state_totals[prev_state] += count
        class_totals[_CHAR_CLASS_BY_STATE[prev_state]] += count
        class_transition_counts[
            _CHAR_CLASS_BY_STATE[prev_state], _CHAR_CLASS_BY_STATE[next_state]
        ] += count

    def estimate_probability(transition: int) -> float:
        prev_state, next_state = divmod(transition, _NUM_STATES)
        prev_class = _CHAR_CLASS_BY_STATE[prev_state]
        next_class = _CHAR_CLASS_BY_STATE[next_state]
        class_prob = (
            (class_transition_counts[prev_class, next_class] + 1)
            / (class_totals[prev_class] + len(_CHAR_CLASSES))
            / len(next_class)
        )
        char_prob = (
            counts[transition] / state_totals[prev_state]
            if state_totals[prev_state]
            else class_prob
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    # A character outside the alphabet is not evidence for either class, so both chains assign it 1.0.
    return [
        estimate_probability(transition) if transition % _NUM_STATES else 1.0
        for transition in range(_NUM_STATES**2)
    ]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it multiple times."""
    return transform(array(value), body)[0]


def _transition_indices(token: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return _let(
        transform(split(token, ""), lambda character: instr(lit(_ALPHABET), character)),
        encode_transitions,
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan in O(n log n); appending to an array would take O(n^2)."""

    def apply_scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, apply_scan_step)


def _find_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return (`value`, `start`, `end`) for the leftmost non-overlapping matches whose value meets `min_length`.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_pattern.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: (length(gap) + length(match)).cast("long")
        )
        return zip_with(
            matches, _prefix_sums(segment_lengths, size(matches)), build_match_struct
        )

    def build_match_struct(match: Column, end: Column) -> Column:
        value = regexp_extract(match, secret_pattern.pattern, secret_pattern.group)
        return struct(
            value.alias("value"), (end - length(match)).alias("start"), end.alias("end")
        )

    empty_matches = array().cast("array<struct<value: string, start: long, end: long>>")
    all_matches = _let(
        regexp_extract_all(text, lit(secret_pattern.pattern), 0),
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            empty_matches
        ),
    )
    return F.filter(
        all_matches, lambda match: length(match["value"]) >= secret_pattern.min_length
    )
