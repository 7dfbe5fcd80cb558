"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import (
    DOC_KEY_COLUMNS,
    doc_key,
    materialize,
    exclude_documents,
)
from skyledger.operators.skew import join_dimension

_WINDOW_WORDS = 5
_FAILS_BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Hash the group keys so that null is a regular key value and threshold rows have a fixed width.
_PEER_GROUP_KEYS = {
    "language": "xxhash64(isnull(lang), lang)",
    "origin": "xxhash64(isnull(source), source)",
}


@dataclass(frozen=True)
class QualityRule:
    """An outlier check that compares a document's signal with its peer group.

    `signal` is a SQL expression over the columns of `compute_text_metrics`. `least_spread` is a lower bound on the
    interquartile range, for groups in which nearly all documents have the same value.
    """

    name: str
    signal: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True


RULES = (
    QualityRule("length", "ln(n_words)", 0.25, rejects_low=True, rejects_high=False),
    QualityRule(
        "word_length", "try_divide(word_chars, n_words)", 0.25, rejects_low=True
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.015),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.06),
    QualityRule("repetition", "try_divide(n_repeat_words, n_words)", 0.03),
    QualityRule("stutter", "try_divide(n_stutters, n_words)", 0.02),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the settings used to compute their thresholds.

    A document fails a rule if its signal is more than `reach` interquartile ranges outside the quartiles.
    Unlike a percentile cutoff, this rejects nothing in a clean source, and the thresholds are robust to outliers
    that make up less than 25% of a group. A source with fewer than `min_peers` documents in a language falls back
    to the language's thresholds, and a language with fewer falls back to the corpus-wide ones. Texts shorter than
    `steady_words` have noisier signals, so their margins are scaled by sqrt(steady_words / n_words).
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 6.0
    min_peers: int = 50
    steady_words: int = 100
    sketch_accuracy: int = 1000


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `compute_text_metrics` counts, `failed_rules` and `kept` per input row.

    A document is kept if it passes the base rule and all adaptive rules. Null and empty texts have no words and
    fail the base rule. A null language or source forms its own group. Duplicate rows are each counted, a signal
    exactly at a threshold passes, and other columns are ignored.
    """
    return _apply_rules(docs, policy).drop(*DOC_KEY_COLUMNS)


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns. Rows sharing an id are evaluated separately."""
    return exclude_documents(
        docs,
        materialize(
            _apply_rules(docs, policy).filter("NOT kept").select(*DOC_KEY_COLUMNS)
        ),
        "lang",
        "source",
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the text metrics used by the quality rules. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words and `n_symbols` the characters `#*$%&|<>`. `n_lines` counts
    non-blank lines and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words covered by
    a repeated 5-gram, and `n_stutters` words equal to the previous word. `base_failed` flags texts with fewer than
    10 words, or with more than 20% of their words in repeated 5-grams.
    """
    passthrough_cols = [*DOC_KEY_COLUMNS, "doc_id", "lang", "source"]
    parse_exprs = alias_exprs(
        words=r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)",
        lines=r"filter(split(coalesce(text, ''), '\n'), line -> btrim(line, ' \t\r\u000B\u000C') <> '')",
        n_symbols="regexp_count(coalesce(text, ''), '[#*$%&|<>]')",
    )
    metric_exprs = alias_exprs(
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols="bigint(n_symbols)",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint({_repeated_word_count_sql()})",
        n_stutters="bigint(size(filter(words, (word, at) -> word = get(words, at - 1))))",
        n_lines="bigint(size(lines))",
    )
    return (
        docs.select(
            *doc_key("lang", "source"), "doc_id", "lang", "source", *parse_exprs
        )
        .select(*passthrough_cols, *metric_exprs)
        .withColumn("base_failed", F.expr(_FAILS_BASE_RULE))
    )


def compute_thresholds(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute `limits` (quartiles and a margin per rule) by language and source, from texts passing the base rule.

    Each task builds quantile sketches (Greenwald-Khanna summaries) that are then merged, so a large source
    shuffles one sketch per task instead of its rows.
    """
    quartile_exprs = {
        rule.name: f"percentile_approx({rule.signal}, array(0.25, 0.75), {policy.sketch_accuracy})"
        for rule in policy.rules
    }
    limits_sql = ", ".join(
        f"{_rule_limits_sql(rule, policy.reach)} AS {rule.name}"
        for rule in policy.rules
    )
    rollup = materialize(
        metrics.filter("NOT base_failed")
        .select("*", *alias_exprs(**_PEER_GROUP_KEYS))
        .rollup(*_PEER_GROUP_KEYS)
        .agg(*alias_exprs(n_peers="count(*)", **quartile_exprs))
        .selectExpr(
            *_PEER_GROUP_KEYS,
            f"if(n_peers >= {policy.min_peers} OR isnull(language), struct({limits_sql}), NULL) AS limits",
        )
    )
    corpus_limits = rollup.filter("isnull(language)").select("limits").scalar()
    language_limits = rollup.filter(
        "isnull(origin) AND isnotnull(language)"
    ).selectExpr("language", "limits AS wider")
    return join_dimension(
        rollup.filter("isnotnull(origin)"), language_limits, ["language"], "origin"
    ).select(
        *_PEER_GROUP_KEYS, F.coalesce("limits", "wider", corpus_limits).alias("limits")
    )


def _apply_rules(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    metrics = materialize(compute_text_metrics(docs))
    thresholds = materialize(compute_thresholds(metrics, policy))
    failures_sql = ", ".join(
        f"if({_rule_fails_sql(rule, policy)}, '{rule.name}', NULL)"
        for rule in policy.rules
    )
    return (
        join_dimension(
            metrics.select("*", *alias_exprs(**_PEER_GROUP_KEYS)),
            thresholds,
            list(_PEER_GROUP_KEYS),
            "doc, variant",
        )
        .selectExpr(
            *metrics.columns, f"array_compact(array({failures_sql})) AS failed_rules"
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _rule_limits_sql(rule: QualityRule, iqr_multiplier: float) -> str:
    q1, q3 = f"{rule.name}[0]", f"{rule.name}[1]"
    margin = f"{iqr_multiplier}D * greatest({q3} - {q1}, {rule.least_spread}D)"
    return f"struct({q1} AS low, {q3} AS high, {margin} AS margin)"


def _rule_fails_sql(rule: QualityRule, policy: QualityPolicy) -> str:
    rule_limits = f"limits.{rule.name}"
    margin = f"{rule_limits}.margin * sqrt(greatest(try_divide({policy.steady_words}, n_words), 1))"
    too_low = f"{rule.rejects_low} AND {rule.signal} < {rule_limits}.low - {margin}"
    return f"{too_low} OR {rule.rejects_high} AND {rule.signal} > {rule_limits}.high + {margin}"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the `words` covered by a repeated n-gram.

    A hash check rules out repeats in most texts. The rest sort their n-grams to find exact duplicates.
    """
    n_windows = f"size(words) - {_WINDOW_WORDS - 1}"
    positions = f"sequence(0, {n_windows} - 1)"
    window = ", ".join(f"words[at + {k}]" for k in range(_WINDOW_WORDS))
    all_distinct = f"size(array_distinct(transform({positions}, at -> xxhash64({window})))) = {n_windows}"
    sorted_ngrams = f"sort_array(transform({positions}, at -> named_struct('gram', concat_ws(' ', {window}), 'at', at)))"
    is_duplicate = "(one, k) -> one.gram = get(grams, k - 1).gram OR one.gram = get(grams, k + 1).gram"
    starts = _let(
        "grams", sorted_ngrams, f"sort_array(filter(grams, {is_duplicate}).at)"
    )
    word_counts = _let(
        "starts",
        starts,
        f"transform(starts, (at, k) -> least({_WINDOW_WORDS}, get(starts, k + 1) - at))",
    )
    return f"CASE WHEN {n_windows} < 2 THEN 0 WHEN {all_distinct} THEN 0 ELSE aggregate({word_counts}, 0, (a, b) -> a + b) END"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name`, evaluating it once however often the lambdas in `body` use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
