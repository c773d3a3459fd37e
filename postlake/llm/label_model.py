"""Label model that estimates the accuracy of each voting rule without ground-truth labels.

Uses the Dawid and Skene (1979) model: every row has a latent class, good or bad, and the rules'
votes are conditionally independent given that class. Rows with the same votes are equivalent, so
Spark counts rows per vote pattern and expectation-maximisation (EM) runs on those counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# At most 3 ** MAX_RULES patterns are collected to the driver, regardless of corpus size.
MAX_RULES = 12

# Prior: a rule mostly abstains, and is correct far more often than not. Its weight is a fixed
# fraction of the row count, so a clean corpus is not split into two classes at any size.
_PRIOR_GIVEN_GOOD = {BAD: 0.05, ABSTAIN: 0.65, GOOD: 0.3}
_PRIOR_SHARE = 0.01

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

VotePattern = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each rule's vote probabilities conditional on the class."""

    rules: Sequence[str]
    good_share: float
    given_good: Sequence[dict[int, float]]
    given_bad: Sequence[dict[int, float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracy_by_rule = {}
        for name, good_probs, bad_probs in zip(
            self.rules, self.given_good, self.given_bad
        ):
            p_correct = (
                self.good_share * good_probs[GOOD]
                + (1 - self.good_share) * bad_probs[BAD]
            )
            p_incorrect = (
                self.good_share * good_probs[BAD]
                + (1 - self.good_share) * bad_probs[GOOD]
            )
            accuracy_by_rule[name] = p_correct / (p_correct + p_incorrect)
        return accuracy_by_rule

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for index, (good_probs, bad_probs) in enumerate(
            zip(self.given_good, self.given_bad)
        ):
            weights = F.lit(
                [math.log(good_probs[vote] / bad_probs[vote]) for vote in VOTES]
            )
            log_odds += weights[votes[index] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def posterior(self, pattern: VotePattern) -> float:
        """Compute ``probability`` locally for a single vote pattern."""
        joint_good = self.good_share * math.prod(
            p[vote] for p, vote in zip(self.given_good, pattern)
        )
        joint_bad = (1 - self.good_share) * math.prod(
            p[vote] for p, vote in zip(self.given_bad, pattern)
        )
        return joint_good / (joint_good + joint_bad)


def fit_label_model(votes_df: DataFrame, rules: Sequence[str]) -> LabelModel:
    """Fit the model to all rows of a DataFrame whose ``votes`` array has one vote per rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    pattern_rows = votes_df.groupBy("votes").count().collect()
    counts = dict(sorted((tuple(votes), n) for votes, n in pattern_rows))
    # Initialise with a soft version of the hard filter: each BAD vote halves P(good).
    posteriors = {pattern: 0.5 ** pattern.count(BAD) for pattern in counts}
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(rules, counts, posteriors)
        previous, posteriors = posteriors, {
            pattern: model.posterior(pattern) for pattern in counts
        }
        if all(
            abs(posteriors[pattern] - previous[pattern]) < _TOLERANCE
            for pattern in counts
        ):
            break
    return model


def _estimate_parameters(
    rules: Sequence[str],
    counts: dict[VotePattern, int],
    posteriors: dict[VotePattern, float],
) -> LabelModel:
    pseudocount = _PRIOR_SHARE * max(sum(counts.values()), 1)

    def fit_class(
        label: int, soft_counts: dict[VotePattern, float]
    ) -> tuple[float, list[dict[int, float]]]:
        total = pseudocount + sum(soft_counts.values())
        prior = {
            vote: _PRIOR_GIVEN_GOOD[vote * label] * pseudocount / total
            for vote in VOTES
        }
        vote_probs = [dict(prior) for _ in rules]
        for pattern, n in soft_counts.items():
            for rule_probs, vote in zip(vote_probs, pattern):
                rule_probs[vote] += n / total
        return total, vote_probs

    n_good, given_good = fit_class(
        GOOD, {p: n * posteriors[p] for p, n in counts.items()}
    )
    n_bad, given_bad = fit_class(
        BAD, {p: n * (1 - posteriors[p]) for p, n in counts.items()}
    )
    return LabelModel(tuple(rules), n_good / (n_good + n_bad), given_good, given_bad)
