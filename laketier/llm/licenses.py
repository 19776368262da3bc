"""Detect license statements in text using conditional compression.

Blocks around license keywords are compressed with each template as a raw zstandard dictionary. A
block that contains a template's text shrinks by about as much as the template itself would, so
templates are ranked by size reduction. Licenses that differ by one word compress almost equally
well, so the top candidates are then diffed with the block word by word. The scan needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort

from laketier.llm.frames import Columns, ensure_parallelism, make_text_udf
from laketier.llm.license_texts import get_standard_templates

# Every word of every template is within ``CONTEXT_CHARS`` of one of these keywords.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\W+reserved|permission|redistribut|creative\W+commons"
    r"|public\W+domain|cc\W+by|cc0|gplv"
)
CONTEXT_CHARS = 300
# Longer keyword regions are scanned in blocks of this size with 50% overlap.
BLOCK_CHARS = 4_000
# A template is a candidate if it saves at least this fraction of what it saves on its own text.
MIN_REDUCTION = 0.35
MAX_CANDIDATES = 12
# A block matches a template if it contains at least this fraction of its words, in order.
MIN_COVERAGE = 0.85
# Words that change what a license allows, or which one is meant. Version numbers do too.
NEGATIONS = {"no", "non", "not", "never", "neither", "nor", "without", "except"}
DECISIVE_WORDS = NEGATIONS | set(
    "affero lesser library only nc nd sa commercial noncommercial noderivatives sharealike".split()
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_LICENSE_MATCH_DDL = (
    "struct<license: string, start: int, end: int, reduction: double, missing: array<string>, "
    "added: array<string>, is_confirmed: boolean>"
)


class LicenseMatch(NamedTuple):
    """A template match, with its character offsets and word-level differences from the template."""

    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]
    is_confirmed: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Add ``license_findings`` in text order, and the sorted names of confirmed ``licenses``.

    ``templates`` are (license, text) pairs up to half a block long; ties go to the first. A match
    is unconfirmed if it is negated or differs from the template in a decisive word or a version.
    Texts with no license statement, including null and empty texts, get two empty lists.
    """
    templates = list(get_standard_templates() if templates is None else templates)
    compiled_templates: list[_LicenseTemplate] = []

    def scan_batch(texts: pa.Array) -> Columns:
        matches = [[]] * len(texts)
        for row_idx in np.flatnonzero(pc.match_substring_regex(texts, cues)):
            if not compiled_templates:
                compiled_templates.extend(
                    _LicenseTemplate(*template) for template in templates
                )
            matches[row_idx] = sorted(
                _scan(texts[row_idx].as_py(), compiled_templates, cues),
                key=lambda m: m.start,
            )
        return [matches]

    matches_col = make_text_udf(scan_batch, f"findings array<{_LICENSE_MATCH_DDL}>")(
        "text"
    )["findings"]
    docs = ensure_parallelism(docs).withColumn("license_findings", matches_col)
    confirmed = F.filter("license_findings", lambda match: match["is_confirmed"])
    return docs.withColumn("licenses", array_sort(array_distinct(confirmed["license"])))


class _LicenseTemplate:
    def __init__(self, name: str, text: str):
        self.name = name
        self.words = [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]
        content = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compress = _make_compressor(dictionary).compress
        baseline_size = len(_make_compressor().compress(content))
        self.best_saving = max(baseline_size - len(self.compress(content)), 1)


def _make_compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        window_log=14,
        hash_log=12,
        chain_log=12,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _encode_words(words: list[str]) -> bytes:
    """Encode words for compression, padded because zstandard never matches the last eight bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))


def _scan(
    text: str, templates: list[_LicenseTemplate], cues: str
) -> Iterator[LicenseMatch]:
    """Yield the best match in each block, then scan the remaining text on either side of it."""
    keyword_regex = re.compile(cues)
    pending: list[tuple[int, int]] = []
    for keyword in keyword_regex.finditer(text):
        start = max(keyword.start() - CONTEXT_CHARS, 0)
        if pending and start <= pending[-1][1]:
            start = pending.pop()[0]
        pending.append((start, min(keyword.end() + CONTEXT_CHARS, len(text))))
    while pending:
        start, end = pending.pop()
        if not keyword_regex.search(text, start, end):
            continue
        is_truncated = end - start > BLOCK_CHARS
        midpoint = start + BLOCK_CHARS // 2
        match = _find_best_match(text, start, min(end, start + BLOCK_CHARS), templates)
        if match and is_truncated and match.start > midpoint:
            # The match may be truncated at the block boundary, so rescan from its start.
            pending += [(start, match.start), (match.start, end)]
        elif match:
            yield match
            pending += [(start, match.start), (match.end, end)]
        elif is_truncated:
            pending.append((midpoint, end))


def _find_best_match(
    text: str, start: int, end: int, templates: list[_LicenseTemplate]
) -> LicenseMatch | None:
    tokens = list(_WORD_PATTERN.finditer(text, start, end))
    words = [_normalize_word(token[0]) for token in tokens]
    block = _encode_words(words)
    baseline_size = len(_make_compressor().compress(block))
    reductions = {
        t: (baseline_size - len(t.compress(block))) / t.best_saving for t in templates
    }
    candidates = sorted(templates, key=reductions.get, reverse=True)[:MAX_CANDIDATES]

    best_match, best_score = None, 0
    matcher = SequenceMatcher(None, b=words, autojunk=False)
    for template in (t for t in candidates if reductions[t] >= MIN_REDUCTION):
        first, stop, missing, added = _diff_words(matcher, template.words, words)
        n_matched = len(template.words) - len(missing)
        score = n_matched - len(missing) - len(added)
        if n_matched >= MIN_COVERAGE * len(template.words) and score > best_score:
            span = tokens[first].start(), tokens[stop - 1].end()
            is_confirmed = _is_acceptable_diff(
                template, missing, added
            ) and not _is_negated(text, span[0])
            best_match = LicenseMatch(
                template.name, *span, reductions[template], missing, added, is_confirmed
            )
            best_score = score
    return best_match


def _diff_words(
    matcher: SequenceMatcher, template_words: list[str], block_words: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the word range a template matches in a block, plus the missing and added words."""
    matcher.set_seq1(template_words)
    runs = matcher.get_matching_blocks()[:-1]
    # Trim short leading and trailing matches far from the rest, since they are coincidental.
    while (
        len(runs) > 1
        and runs[1].b - runs[0].b > 3 * runs[0].size + runs[1].a - runs[0].a
    ):
        del runs[0]
    while (
        len(runs) > 1
        and runs[-1].b - runs[-2].b > 3 * runs[-1].size + runs[-1].a - runs[-2].a
    ):
        del runs[-1]
    template_indices = {run.a + offset for run in runs for offset in range(run.size)}
    block_indices = {run.b + offset for run in runs for offset in range(run.size)}
    first = min(block_indices, default=0)
    stop = max(block_indices, default=-1) + 1
    missing = [
        word for i, word in enumerate(template_words) if i not in template_indices
    ]
    return (
        first,
        stop,
        missing,
        [block_words[i] for i in range(first, stop) if i not in block_indices],
    )


def _is_acceptable_diff(
    template: _LicenseTemplate, missing: list[str], added: list[str]
) -> bool:
    """Return whether the diff preserves the license's meaning. Short templates allow no edits."""
    versions = {
        word for previous, word in pairwise(template.words) if previous == "version"
    }
    changes_meaning = DECISIVE_WORDS.intersection(
        missing + added
    ) or versions.intersection(missing)
    return (
        not changes_meaning
        and len(missing + added) <= max(len(template.words) - 16, 0) // 5
    )


def _is_negated(text: str, start: int) -> bool:
    """Return whether any of the three words before a match, in the same sentence, is a negation."""
    sentence = re.split(r"[.!?;\n]", text[max(start - 80, 0) : start])[-1]
    return not NEGATIONS.isdisjoint(
        map(_normalize_word, _WORD_PATTERN.findall(sentence)[-3:])
    )
