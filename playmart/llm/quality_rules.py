"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. No rule has a veto or a hand-tuned weight:
expectation-maximization uses rule agreement across the corpus to estimate each rule's vote
distribution on good and bad documents (Dawid and Skene, 1979). A document is kept if it is more
likely good than bad. Documents are processed only by DataFrame functions, and no text is shuffled.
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
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playmart.llm.execution import as_valid_text, with_struct_fields
from playmart.session import materialize

GOOD, ABSTAIN, BAD = VOTES = (1, 0, -1)
MAX_RULES = 10

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_NGRAM_SIZE = 5
# Prior vote distributions for any rule, given a good or a bad document. A defect triggers only a
# few rules, so bad documents often get good votes, while good documents rarely get bad votes.
_VOTE_PRIOR_IF_GOOD = {GOOD: 0.9, ABSTAIN: 0.099, BAD: 0.001}
_VOTE_PRIOR_IF_BAD = {GOOD: 0.5, ABSTAIN: 0.1, BAD: 0.4}
# Prior strength as a pseudo-count: this fraction of the corpus plus a fixed number of documents.
_ASSUMED_SHARE, _ASSUMED_DOCUMENTS = 0.02, 10


@dataclass(frozen=True)
class Rule:
    """A labeling rule: two SQL predicates on :func:`measure` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 7.5 * n_words",
    ),
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters >= 0.92 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule("capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule("plain_words", "n_odd_words <= 0.1 * n_words", "n_odd_words > 0.3 * n_words"),
    Rule(
        "variety",
        "n_distinct_words >= 0.5 * n_words",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
    Rule("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's vote probabilities given the true label."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio in favor of the document being good."""
        return math.log(self.if_good[rule_index][vote] / self.if_bad[rule_index][vote])

    def accuracy(self, rule_index: int) -> float:
        """Return the probability that a rule is correct when it does not abstain."""
        if_good = self.if_good[rule_index]
        if_bad = self.if_bad[rule_index]
        prior = self.good_share
        p_correct = prior * if_good[GOOD] + (1 - prior) * if_bad[BAD]
        return p_correct / (
            p_correct + prior * if_good[BAD] + (1 - prior) * if_bad[GOOD]
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for rule_index in range(len(self.if_good)):
            log_odds += lit([self.evidence(rule_index, vote) for vote in VOTES])[
                GOOD - votes[rule_index]
            ]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`measure` columns and quality filter result.

    ``votes`` holds 1, 0 or -1 per rule and ``p_good`` is the posterior. ``base_failed`` flags texts
    with fewer than ten words (including null and empty ones) or with over 20% of their words in
    repeated n-grams. ``kept`` is true unless the row is flagged or ``p_good`` is below
    ``min_probability``. Duplicate rows and null ids are preserved, and extra columns are ignored.
    """
    metrics = measure(docs.select("doc_id", "text")).drop("text")
    votes_df = materialize(metrics, as_table=True).withColumn(
        "votes", array(*(rule.vote for rule in rules))
    )
    p_good = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    passes_filter = ~base_failed & (p_good >= min_probability)
    return votes_df.withColumns(
        {"p_good": p_good, "base_failed": base_failed, "kept": passes_filter}
    )


def fit_label_model(
    votes_df: DataFrame, num_rules: int, tolerance: float = 1e-7
) -> LabelModel:
    """Run expectation-maximization on the ``votes`` column until convergence.

    Rows with identical votes are equivalent to the model, so Spark aggregates them once and the
    driver iterates over at most ``3 ** MAX_RULES`` counts.
    """
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_counts = sorted(
        (tuple(votes), n) for votes, n in votes_df.groupBy("votes").count().collect()
    )
    total = sum(count for _, count in vote_counts)
    pseudo_count = _ASSUMED_SHARE * total + _ASSUMED_DOCUMENTS

    def estimate_vote_probs(
        weights: list[float], prior: Mapping[int, float]
    ) -> list[dict[int, float]]:
        rule_counts = [
            {vote: pseudo_count * prior[vote] for vote in VOTES}
            for _ in range(num_rules)
        ]
        for (votes, count), weight in zip(vote_counts, weights):
            for counts, vote in zip(rule_counts, votes):
                counts[vote] += count * weight
        return [
            {vote: n / sum(counts.values()) for vote, n in counts.items()}
            for counts in rule_counts
        ]

    model = LabelModel(
        0.8, [_VOTE_PRIOR_IF_GOOD] * num_rules, [_VOTE_PRIOR_IF_BAD] * num_rules
    )
    prev_posteriors = [math.inf] * len(vote_counts)
    while True:
        log_ratios = (
            sum(map(model.evidence, range(num_rules), votes))
            for votes, _ in vote_counts
        )
        posteriors = [
            1 / (1 + math.exp(-model.prior_log_odds - log_ratio))
            for log_ratio in log_ratios
        ]
        if all(
            abs(curr - prev) < tolerance
            for curr, prev in zip(posteriors, prev_posteriors)
        ):
            return model
        expected_good = sum(
            count * p_good for (_, count), p_good in zip(vote_counts, posteriors)
        )
        model = LabelModel(
            (expected_good + 1) / (total + 2),
            estimate_vote_probs(posteriors, _VOTE_PRIOR_IF_GOOD),
            estimate_vote_probs(
                [1 - p_good for p_good in posteriors], _VOTE_PRIOR_IF_BAD
            ),
        )
        prev_posteriors = posteriors


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add text metrics for each document, overwriting columns with the same names.

    Null text is treated as empty. Words are split on ASCII whitespace and lines on line feeds.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_odd_words``: words that are not alphanumeric with ordinary punctuation;
    - ``n_letters``, ``n_capitals`` and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    """
    valid_text = as_valid_text(text)

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(valid_text, f"[^{char_class}]+", ""))

    def compute_word_stats(words: Column) -> Column:
        plain_word_pattern = (
            r"""^["'(]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*[.,;:!?]?["')]?[.,;:]?$"""
        )
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            size(array_distinct(words)).alias("n_distinct_words"),
            size(F.filter(words, lambda word: ~word.rlike(plain_word_pattern))).alias(
                "n_odd_words"
            ),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def build_metrics(word_stats: Column, lines: Column) -> dict[str, Column]:
        return {
            "n_words": word_stats["n_words"],
            "word_chars": word_stats["word_chars"],
            "n_symbols": count_chars(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": word_stats["n_repeat_words"],
            "n_lines": size(lines),
            "n_distinct_words": word_stats["n_distinct_words"],
            "n_odd_words": word_stats["n_odd_words"],
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }

    parsed = struct(
        _let(
            regexp_extract_all(valid_text, lit(_WORD_PATTERN), 0), compute_word_stats
        ).alias("words"),
        F.filter(split(valid_text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def cast_metrics(fields: Column) -> Column:
        metrics = build_metrics(fields["words"], fields["lines"]).items()
        return struct(*(value.cast("long").alias(name) for name, value in metrics))

    return with_struct_fields(
        docs,
        _let(parsed, cast_metrics),
        list(build_metrics(parsed["words"], parsed["lines"])),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by an n-gram that occurs more than once."""

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_ngram) | (entry["phrase"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _let(_let(sort_array(indexed), find_duplicate_starts), count_covered),
        )

    ngrams = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE),
        lambda start: concat_ws(
            " ", *(get(words, start + offset) for offset in range(_NGRAM_SIZE))
        ),
    )
    return coalesce(
        when(size(words) > _NGRAM_SIZE, _let(ngrams, count_words_in_duplicates)), lit(0)
    )
