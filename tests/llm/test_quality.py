"""Quality rules with adaptive thresholds. The junk is made up for the tests."""

from collections import Counter
from random import Random

from skyledger.llm import quality, queries
from tests.llm.corpora import make_documents_df, sort_rows, generate_text, words
from tests.support import connect_duckdb, physical_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    raw = (text or "").encode()
    tokens = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    ngrams = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    counts = (
        len(tokens),
        len(b"".join(tokens).decode()),
        sum(byte in b"#*$%&|<>" for byte in raw),
    )
    return (
        *counts,
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = Random(6)
    phrase = generate_text(rng, 5)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n\t",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n x\n\n \n \nx\r\nx",
        "é🌧 #*$%&|<>@ b\x1cc\vd",
    ]
    texts += [
        f"{phrase} {generate_text(rng, count)} {phrase}" for count in (39, 40)
    ] + [long_text, f"{long_text} {long_text[:900]}"]
    texts += [" ".join(rng.choices("abc", k=40)) for _ in range(20)]
    metrics_df = quality.compute_text_metrics(
        make_documents_df(spark, enumerate(texts))
    )
    assert "Python" not in physical_plan(metrics_df) and "Arrow" not in physical_plan(
        metrics_df
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert sort_rows(metrics_df.select("doc_id", *METRIC_COLUMNS).collect()) == expected


def test_thresholds_adapt_to_peer_group(spark):
    rng = Random(9)

    def generate_markup() -> str:
        return " ".join(
            f"<{word}>" if k % 4 == 0 else word for k, word in enumerate(words(rng, 80))
        )

    baseline = [(k, generate_text(rng, 80), "en", "books") for k in range(90)]
    baseline += [(100 + k, generate_markup(), "en", "code") for k in range(20)]
    baseline += [(200 + k, generate_markup(), None, None) for k in range(20)]
    text = generate_markup()
    # A source with too few peers falls back to language-level thresholds. A null language forms its own group.
    accepted = [
        (1000, text, "en", "code"),
        (1001, text, None, "small"),
        (None, generate_text(rng, 80), "en", "books"),
    ]
    rejected = [
        (1000, text, "en", "books"),
        (1002, text, "en", "small"),
        (1003, None, "xx", "new"),
    ] * 2
    docs_df = make_documents_df(spark, baseline + accepted + rejected)
    policy = quality.QualityPolicy(min_peers=20)

    filtered_df = quality.filter_by_quality(docs_df, policy)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect()
    ) == sort_rows(baseline + accepted)
    rejected_df = (
        quality.assess_quality(docs_df, policy)
        .filter("NOT kept")
        .select("doc_id", "base_failed", "failed_rules")
    )
    expected_reasons = [
        (1000, False, ["symbols"]),
        (1002, False, ["symbols"]),
        (1003, True, []),
    ]
    assert sort_rows(rejected_df.collect()) == sort_rows(expected_reasons * 2)


def test_short_text_gets_wider_tolerance_but_fails_on_repeated_words(spark):
    rng = Random(3)
    long_words = [f"{word:x<9}" for word in words(rng, 200)]
    repetitive_text = " ".join(f"{word} {word}" for word in words(rng, 8))
    texts = [
        " ".join(long_words[:10]),
        " ".join(long_words),
        repetitive_text,
        *(generate_text(rng, 5 * k) for k in range(10, 70)),
    ]
    rejected_df = (
        quality.assess_quality(make_documents_df(spark, enumerate(texts)))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert sort_rows(rejected_df.collect()) == [(1, ["word_length"]), (2, ["stutter"])]


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    sample = connect_duckdb(sample_dir).sql(
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    )
    confusion_matrix = Counter()
    for doc_id, text, label in sample.fetchall():
        assert tuple(
            verdicts[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
        if not verdicts[doc_id].base_failed:
            confusion_matrix[label, verdicts[doc_id].kept] += 1
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
