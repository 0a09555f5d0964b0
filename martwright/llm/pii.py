"""PII detection and masking using weak supervision.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
reported. Names, street addresses, local numbers and the like are harder to distinguish from other
text, so regex, gazetteer and context labelers vote on them. One scan counts vote patterns across
the corpus, expectation-maximization estimates each labeler's reliability from those counts, and
the resulting soft labels train a span classifier. A second scan applies that classifier.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.llm.columns import to_valid_utf8, unused_column_prefix
from martwright.llm.pii_kinds import PII_KINDS, Candidate
from martwright.llm.tasks import with_python_columns
from martwright.llm.weak_supervision import LabelModel, SpanClassifier
from martwright.storage.scratch import workspace

STRICT_KINDS = tuple(kind.strict.name for kind in PII_KINDS if kind.strict)
SPAN_KINDS = (*STRICT_KINDS, *(kind.loose.name for kind in PII_KINDS))

_HINTS = {
    finder.hint for kind in PII_KINDS for finder in (kind.strict, kind.loose) if finder
}
_N_FEATURES = len(Candidate.at("", 0, 0).features())


class PiiSpan(NamedTuple):
    """A detected PII span, with ``[start, end)`` offsets in code points and a probability score."""

    kind: str
    start: int
    end: int
    score: float


class _Example(NamedTuple):
    kind: int
    certain: bool
    votes: list[int]
    features: list[int]


@dataclass(frozen=True)
class PiiModel:
    """A label model and classifier for each of :data:`PII_KINDS`. Size is fixed at about 1 MB."""

    label_models: tuple[LabelModel, ...]
    classifiers: tuple[SpanClassifier, ...]
    threshold: float = 0.5

    def spans(self, text: str) -> list[PiiSpan]:
        """Return the PII spans in a text, ordered by :data:`SPAN_KINDS`, then by start offset."""
        strict_spans = []
        predicted = []
        candidates_by_kind = defaultdict(list)
        for start, end, example in _iter_candidates(text):
            if example.certain:
                strict_spans.append(
                    PiiSpan(PII_KINDS[example.kind].strict.name, start, end, 1.0)
                )
            else:
                candidates_by_kind[example.kind].append(
                    (start, end, example.votes, example.features)
                )
        for kind, candidates in candidates_by_kind.items():
            starts, ends, votes, features = zip(*candidates)
            scores = (
                self.classifiers[kind]
                .score(np.array(votes), np.array(features))
                .tolist()
            )
            scored = (
                PiiSpan(PII_KINDS[kind].loose.name, *span)
                for span in zip(starts, ends, scores)
            )
            predicted += [span for span in scored if span.score > self.threshold]
        return strict_spans + sorted(
            _merged(predicted), key=lambda span: SPAN_KINDS.index(span.kind)
        )

    def masked(self, text: str) -> str | None:
        """Replace PII with placeholders like ``[EMAIL]``, or return None if no PII is found."""
        spans = self.spans(text)
        if not spans:
            return None
        while spans:
            parts, cursor = [], 0
            for span in _merged(spans):
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
                cursor = span.end
            text = "".join([*parts, text[cursor:]])
            # Rescan, since a number adjacent to a masked one may only match after masking.
            spans = [span for span in self.spans(text) if span.kind in STRICT_KINDS]
        return text


def fit_pii_model(docs: DataFrame, max_training_spans: int = 20_000) -> PiiModel:
    """Fit a PII model on the ``text`` column. An empty corpus weights all labelers equally.

    Labeler reliabilities are estimated from all candidates. Each kind's classifier is trained on at
    most ``max_training_spans`` distinct candidates, sampled by hash. The driver collects only this
    sample, as hashed features, and the counts of up to 2 * 3^5 vote patterns per kind.
    """

    def featurize(texts: pa.Array) -> list:
        return [
            [
                [example for *_, example in _iter_candidates(text)]
                for text in texts.to_pylist()
            ]
        ]

    schema = "found array<struct<kind:int,certain:boolean,votes:array<int>,features:array<int>>>"
    featurized = with_python_columns(
        docs.select("text"), to_valid_utf8("text"), featurize, schema
    )
    label_models, classifiers = [], []
    with workspace(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            featurized.select(F.inline("found")).groupBy(*_Example._fields).count()
        )
        count_exprs = F.sum("count").alias("n"), F.count("*").alias("n_distinct")
        patterns = sorted(
            examples.groupBy("kind", "certain", "votes").agg(*count_exprs).collect()
        )
        for kind_idx, kind in enumerate(PII_KINDS):
            kind_patterns = [
                pattern for pattern in patterns if pattern.kind == kind_idx
            ]
            label_model = LabelModel.fit(
                *_build_vote_matrix(kind_patterns, len(kind.labelers)),
                np.array([pattern.n for pattern in kind_patterns], float),
            )
            n_examples = sum(pattern.n_distinct for pattern in kind_patterns)
            sample = _sample_examples(
                examples.filter(F.col("kind") == kind_idx),
                n_examples,
                max_training_spans,
            )
            features = np.array([row.features for row in sample], int).reshape(
                -1, _N_FEATURES
            )
            label_models.append(label_model)
            classifiers.append(
                SpanClassifier.fit(
                    label_model,
                    *_build_vote_matrix(sample, len(kind.labelers)),
                    features,
                )
            )
    return PiiModel(tuple(label_models), tuple(classifiers))


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add a ``pii`` column from :meth:`PiiModel.spans`, fitting a model first if none is given.

    Each row's full text is scanned, regardless of IDs or duplicate rows. Null or empty text has no
    spans. Spans of different :data:`STRICT_KINDS` may overlap; spans predicted by the classifier
    never overlap any other span.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or fit_pii_model(docs)
    )
    return with_python_columns(
        docs,
        to_valid_utf8("text"),
        lambda texts: [list(map(broadcast_model.value.spans, texts.to_pylist()))],
        "pii array<struct<kind:string,start:long,end:long,score:double>>",
    )


def mask_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace the spans :func:`find_pii` detects in ``text`` with placeholders naming their kind.

    Overlapping spans share one placeholder. No rows are dropped, and rows without PII, including
    those with null or empty text, are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or fit_pii_model(docs)
    )
    masked_col = f"{unused_column_prefix(docs)}_masked"
    masked_docs = with_python_columns(
        docs,
        to_valid_utf8("text"),
        lambda texts: [list(map(broadcast_model.value.masked, texts.to_pylist()))],
        f"{masked_col} string",
    )
    return masked_docs.withColumn("text", F.coalesce(masked_col, "text")).drop(
        masked_col
    )


def _iter_candidates(text: str) -> Iterator[tuple[int, int, _Example]]:
    """Yield the strict matches, followed by the loose candidates that do not overlap them."""
    hints = {hint for hint in _HINTS if re.search(hint, text)}
    strict_mask = bytearray(len(text))
    for is_strict in (True, False):
        for kind_idx, kind in enumerate(PII_KINDS):
            finder = kind.strict if is_strict else kind.loose
            for start, end in (
                finder.spans(text) if finder and finder.hint in hints else ()
            ):
                if is_strict:
                    strict_mask[start:end] = b"\1" * (end - start)
                elif any(strict_mask[start:end]):
                    continue
                span = Candidate.at(text, start, end)
                yield start, end, _Example(
                    kind_idx, is_strict, kind.votes(span), span.features()
                )


def _sample_examples(examples: DataFrame, n_examples: int, limit: int) -> list[Row]:
    """Collect a hash-based sample. Tasks prefilter, so they send about ``limit`` rows in total."""
    if not n_examples:
        return []
    row_hash = F.xxhash64(*_Example._fields)
    return (
        examples.filter(F.pmod(row_hash, F.lit(n_examples)) < limit)
        .orderBy(row_hash)
        .take(limit)
    )


def _build_vote_matrix(
    rows: list[Row], n_labelers: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], int).reshape(-1, n_labelers)
    return votes, np.array([row.certain for row in rows], bool)


def _merged(spans: list[PiiSpan]) -> list[PiiSpan]:
    """Sort spans by start and merge overlaps, keeping the first kind and the highest score."""
    merged: list[PiiSpan] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < (last := merged[-1]).end:
            end = max(last.end, span.end)
            score = max(last.score, span.score)
            merged[-1] = last._replace(end=end, score=score)
        else:
            merged.append(span)
    return merged
