"""Quality filtering by weak supervision (Ratner et al., "Data programming", 2016).

Each rule votes to accept a document, votes to reject it, or abstains. Expectation-maximisation estimates each rule's
accuracy from the agreement between rules, without labels, and the weighted votes give a probability of good quality.
A single failed rule therefore does not discard a document that the other rules accept.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.execution import collect_bounded
from ringwatch.llm.logistic import sigmoid

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# The default rules produce at most 73,728 distinct vote patterns, regardless of corpus size.
MAX_VOTE_PATTERNS = 250_000
# Assume every rule is better than chance, which makes the two classes identifiable, and that none is perfect.
ACCURACY_RANGE = (0.55, 0.99)
_FIRST_ACCURACY = 0.8
_PRIOR_VOTES = 2
_MAX_STEPS = 200


@dataclass(frozen=True)
class LabellingRule:
    """A labelling function defined by two SQL predicates over ``stats``. It abstains when neither is true."""

    name: str
    rejects: str
    accepts: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.rejects), -1).when(F.expr(self.accepts), 1).otherwise(0)
        )


# Rules that detect text that is not natural language. None of their metrics drifts with text length.
_DEGENERATE_RULES = (
    LabellingRule("stutters", "stats.n_stutters > 0.3 * stats.n_words"),
    LabellingRule("vocabulary", "stats.n_nearby_words > 0.8 * stats.n_words"),
    # The index of coincidence is at least 6% for natural language and 3.8% for random letters.
    LabellingRule(
        "even_letters",
        "stats.n_ascii_letters > 99 and stats.n_letter_matches < pow(stats.n_ascii_letters, 2) / 23",
    ),
    LabellingRule(
        "stop_words",
        "stats.n_words >= 50 and stats.n_stop_words < 0.01 * stats.n_words"
        " and 2 * stats.n_ascii_letters > stats.n_letters",
    ),
)
# Plain words and full stops are weak evidence, so they count as accept votes only if no rule above rejects the text.
_NOT_DEGENERATE_SQL = " and ".join(
    f"not ({rule.rejects})" for rule in _DEGENERATE_RULES
)
DEFAULT_RULES = (
    LabellingRule("symbols", "stats.n_symbols > 0.25 * stats.n_words"),
    LabellingRule("letters", "stats.n_letters < 0.75 * stats.word_chars"),
    LabellingRule("digits", "stats.n_digits > 0.3 * stats.word_chars"),
    LabellingRule("letterless_words", "stats.n_letterless_words > 0.3 * stats.n_words"),
    LabellingRule("capitals", "stats.n_upper_words > 0.5 * stats.n_words"),
    LabellingRule("exclamations", "stats.n_exclamations > 0.3 * stats.n_words"),
    LabellingRule(
        "word_length",
        "stats.word_chars not between 2 * stats.n_words and 14 * stats.n_words",
    ),
    *_DEGENERATE_RULES,
    LabellingRule("repeated_pairs", "stats.n_nearby_pairs > 0.5 * stats.n_words"),
    LabellingRule("repeated_lines", "stats.n_dup_lines > 0.4 * stats.n_lines"),
    # Plain words and stop words are highly correlated, so they share one vote.
    LabellingRule(
        "plain_words",
        "stats.n_plain_words < 0.6 * stats.n_words",
        f"stats.n_plain_words > 0.7 * stats.n_words and stats.n_stop_words > 0.08 * stats.n_words and {_NOT_DEGENERATE_SQL}",
    ),
    LabellingRule(
        "sentences",
        "stats.n_sentence_lines = 0 and stats.n_lines >= 10",
        f"stats.n_sentence_lines > 0.5 * stats.n_lines and {_NOT_DEGENERATE_SQL}",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Labelling rules and their estimated accuracies, with a uniform class prior."""

    rules: Sequence[LabellingRule]
    accuracies: np.ndarray

    def probability(self) -> Column:
        """Return the posterior probability of good quality, which is 0.5 when all rules abstain."""
        rule_weights = zip(self.rules, _log_odds(self.accuracies).tolist(), strict=True)
        return 1 / (
            1
            + F.exp(
                -sum(
                    (rule.vote() * weight for rule, weight in rule_weights), F.lit(0.0)
                )
            )
        )


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[LabellingRule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows, which are first aggregated in Spark to a count per vote pattern."""
    pattern_counts = (
        stats_df.select(F.array(*[rule.vote() for rule in rules]).alias("votes"))
        .groupBy("votes")
        .count()
    )
    rows = sorted(
        collect_bounded(pattern_counts, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    votes = np.array([row["votes"] for row in rows]).reshape(len(rows), len(rules))
    counts = np.array([row["count"] for row in rows], float)

    n_votes = counts @ (votes != 0)
    accuracies = np.full(len(rules), _FIRST_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_good = sigmoid(votes @ _log_odds(accuracies))
        n_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        estimate = np.clip(
            (n_correct + _PRIOR_VOTES * _FIRST_ACCURACY) / (n_votes + _PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        if np.allclose(estimate, accuracies, rtol=1e-9):
            break
        accuracies = estimate
    return LabelModel(rules, accuracies)


def classify_quality(
    stats_df: DataFrame,
    rules: Sequence[LabellingRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Fit a label model on ``stats_df``, the output of :func:`statistics.with_statistics`, and classify every row.

    Adds ``objections`` (the rules that voted to reject), ``quality_probability``, ``base_failed`` and ``kept``. A text
    fails the base check, and is never kept, if it has fewer than 10 words or over 20% of them are in repeated 5-grams,
    so null and empty texts fail. ``min_probability`` is inclusive. Ids are ignored, and duplicate rows are each counted
    and returned. ``stats_df`` is scanned twice, so materialize it first if the text column is not needed.

    Some default rules abstain on texts that are too short to assess; none has an upper length limit. They expect
    Latin-script text to contain English, German, French or Spanish stop words.
    """
    probability = fit_label_model(stats_df, rules).probability()
    stats = F.col("stats")
    base_failed = (stats.n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words
    )
    return stats_df.withColumns(
        {
            "objections": F.array_compact(
                F.array(*[F.when(rule.vote() < 0, rule.name) for rule in rules])
            ),
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
        }
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
