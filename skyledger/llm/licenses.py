"""Licence detection using a positional inverted index of rare words."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.buffers import ALPHANUMERIC
from skyledger.llm.frames import text_bytes, unwrap_rows, wrap_rows
from skyledger.llm.license_notices import MENTIONS, STATEMENTS, Notice

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if is_word else 32
    for byte, is_word in zip(bytes(range(256)).lower(), ALPHANUMERIC)
)
# The index is serialized with every task, so cap the total number of template words.
_MAX_TEMPLATE_WORDS = 1_000_000
_MATCH_TYPE = pa.struct(
    {"first_word": pa.int64(), "label": pa.string(), "score": pa.float64()}
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = MENTIONS + STATEMENTS,
    min_score: float = 0.5,
    slack: int = 3,
) -> DataFrame:
    """Add `n_words` and `licenses`, a sorted array of (first_word, label, score) for each matched notice.

    Words are runs of digits, letters and non-ASCII characters; ASCII letters match case-insensitively. Template
    words are weighted by their inverse document frequency (IDF) in `docs`, and the rarest are indexed by position.
    When two rare words in a text imply the same template start, that candidate is verified: every key phrase must
    occur within `slack` words of its expected position, as must words totalling at least `min_score` of the
    template's weight. The score is that fraction, and `first_word` is the position of the first key phrase.

    Overlapping notices are all reported. Null and empty texts have no words and no licences. Duplicate rows
    are each counted. Document ids are not used.
    """
    templates = [_Template.of(notice) for notice in notices]
    if sum(len(template.words) for template in templates) > _MAX_TEMPLATE_WORDS:
        raise ValueError("too many notices for one scan")
    index = _RareWordIndex(templates, _compute_idf(docs, templates), min_score, slack)

    @F.arrow_udf(
        "struct<n_words: bigint, licenses: array<struct<first_word: bigint, label: string, score: double>>>"
    )
    def scan_texts(texts: pa.Array) -> pa.Array:
        results = (
            (len(words), index.matches(words))
            for words in (_tokenize(text.as_py()) for text in texts)
        )
        return pa.array(
            results,
            pa.struct({"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)}),
        )

    scanned_df = wrap_rows(docs, scan_texts(text_bytes()).alias("scan"))
    return unwrap_rows(scanned_df, n_words="scan.n_words", licenses="scan.licenses")


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _Template(NamedTuple):
    label: str
    words: list[bytes]
    key_phrases: list[tuple[int, list[bytes]]]

    @classmethod
    def of(cls, notice: Notice) -> _Template:
        words, key_phrases = [], []
        for i, part in enumerate(re.split(rb"[{}]", notice.text.encode())):
            if i % 2 and _tokenize(part):
                key_phrases.append((len(words), _tokenize(part)))
            words += _tokenize(part)
        if not key_phrases:
            raise ValueError(f"the notice for {notice.label} has no key phrase")
        return cls(notice.label, words, key_phrases)


def _compute_idf(docs: DataFrame, templates: Sequence[_Template]) -> dict[bytes, float]:
    """Compute the IDF of each template word. The collected result is bounded by the template vocabulary."""
    vocabulary = frozenset(word for template in templates for word in template.words)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(vocabulary.intersection(_tokenize(text.as_py())))
        yield pa.record_batch(
            {
                "word": pa.array(counts, pa.binary()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    partial_counts_df = docs.select(text_bytes()).mapInArrow(
        count_doc_freqs, "word binary, n bigint"
    )
    n_docs = docs.count()
    doc_freqs = dict(partial_counts_df.groupBy("word").sum().collect())
    # Smooth the IDF so very rare words have similar weights; otherwise an unseen word would dominate a notice's score.
    smoothing = 1 + n_docs / 100
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + smoothing))
        for word in vocabulary
    }


class _RareWordIndex:
    """Inverted index from each template's rarest words to (template id, position) postings."""

    def __init__(
        self,
        templates: Sequence[_Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self._templates = templates
        self._idf = idf
        self._min_score = min_score
        self._slack = slack
        postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            for position in self._rarest_positions(template):
                postings[template.words[position]].append((template_id, position))
        self._postings = dict(postings)
        self._rare_words = frozenset(postings)
        self._votes_needed = [min(2, len(template.words)) for template in templates]

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """Return (first_word, label, score) for each verified match, sorted by position."""
        rare_words = self._rare_words.intersection(words)
        template_votes = Counter(
            template_id
            for word in rare_words
            for template_id, _ in self._postings[word]
        )
        candidates = {
            template_id
            for template_id, votes in template_votes.items()
            if votes >= self._votes_needed[template_id]
        }
        if not candidates:
            return []
        word_postings = {
            word: [entry for entry in self._postings[word] if entry[0] in candidates]
            for word in rare_words
        }
        hits = (
            (i, word_postings[word])
            for i, word in enumerate(words)
            if word in word_postings
        )
        start_votes = Counter(
            (template_id, i - position)
            for i, postings in hits
            for template_id, position in postings
        )

        best_scores: dict[tuple[int, str], float] = {}
        for (template_id, start), votes in start_votes.items():
            template = self._templates[template_id]
            if votes >= self._votes_needed[template_id] and (
                match := self._verified(template, words, start)
            ):
                key = match[0], template.label
                best_scores[key] = max(match[1], best_scores.get(key, 0))
        return [(*key, score) for key, score in sorted(best_scores.items())]

    def _rarest_positions(self, template: _Template) -> set[int]:
        """Return the positions of the three rarest words and the two rarest in the longest key phrase.

        Key phrases are mandatory, so every match contains the latter two.
        """

        def select_rarest(positions: range, count: int) -> list[int]:
            return sorted(
                positions, key=lambda position: -self._idf[template.words[position]]
            )[:count]

        start, phrase = max(
            template.key_phrases, key=lambda key_phrase: len(key_phrase[1])
        )
        return {
            *select_rarest(range(len(template.words)), 3),
            *select_rarest(range(start, start + len(phrase)), 2),
        }

    def _verified(
        self, template: _Template, words: list[bytes], start: int
    ) -> tuple[int, float] | None:
        phrase_starts = [
            self._find(phrase, words, start + position)
            for position, phrase in template.key_phrases
        ]
        if None in phrase_starts:
            return None
        weights = [self._idf[word] for word in template.words]
        matched = (
            self._find([word], words, i) is not None
            for i, word in enumerate(template.words, start)
        )
        score = math.fsum(
            weight for weight, is_match in zip(weights, matched) if is_match
        ) / math.fsum(weights)
        return (phrase_starts[0], score) if score >= self._min_score else None

    def _find(
        self, phrase: list[bytes], words: list[bytes], expected_start: int
    ) -> int | None:
        """Return the phrase position closest to `expected_start`, or None if there is none within `slack` words."""
        search_range = range(
            max(expected_start - self._slack, 0), expected_start + self._slack + 1
        )
        positions = (i for i in search_range if words[i : i + len(phrase)] == phrase)
        return min(positions, key=lambda i: abs(i - expected_start), default=None)
