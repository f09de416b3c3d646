"""License detection using dictionary compression.

The text around license keywords is split into candidate blocks. Each block is compressed once without a
dictionary and once with each template as a zstandard raw dictionary: a template contained in the block
saves nearly its full length. The templates with the highest savings are then diffed against the block word
by word, which distinguishes licenses that differ by a single clause or digit and reports what was changed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seedline.llm.arrays import map_texts
from seedline.llm.corpus import select_texts
from seedline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)

# A block is all text within KEYWORD_CONTEXT_CHARS of a keyword. Every part of a template is within that distance of one.
KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|reserved|permission|redistribut|warrant|liab|software|commons|gpl|gfdl|\bcc[ -]?(?:by|0)"
KEYWORD_CONTEXT_CHARS = 300

# Number of top-ranked templates diffed per batch, and the minimum saving (relative to a template's own text) to qualify.
WINNERS = 6
MIN_COMPRESSION_SAVING = 0.5

# Templates with at least this many words may differ from a finding by this ratio; shorter ones must match exactly.
FUZZY_MATCH_MIN_WORDS = 12
MAX_DIFFERENCE_RATIO = 0.25

# Words that change what a license permits when added or removed.
RESTRICTION_WORDS = frozenset(
    "not no non never only except unless must shall commercial noncommercial prohibited".split()
)

# A sentence adjacent to a license counts as an additional restriction if it matches one of these forms.
_USAGE_PATTERN = r"(?:use|used|usage|sell|sold|resale|(?:re)?distribut\w+|modif\w+)"
_RESTRICTION_PATTERN = re.compile(
    rf"(?i)\b{_USAGE_PATTERN}\b.{{0,80}}\b(?:prohibited|forbidden|not\W+(?:allowed|permitted))\b"
    rf"|\b(?:may|must|shall|can|do)\W*not\W+(?:be\W+)?{_USAGE_PATTERN}\b(?!.{{0,40}}\bexcept\W+in\W+compliance)"
    r"|\b(?:no|not\W+for)\W+commercial\b|\bnon-?commercial\W+(?:use|purposes)\W+only\b",
    re.DOTALL,
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n[^\w\n]*\n")

# Upper bound on the length of a license's full text.
MAX_FULL_TEXT_CHARS = 50_000

# Spelling variants to normalize, and words to ignore because they only introduce a version number.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
}
_CANONICAL_SPELLINGS |= {"gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl"}
_IGNORED_WORDS = {"version", "v"}

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
_CHUNK_BYTES = 8 << 20
_FINDINGS_SCHEMA = (
    "array<struct<license: string, terms: string, start: bigint, end: bigint, saving: double, "
    "wording: string, missing: array<string>, added: array<string>>>"
)


def _tokenize(
    text: str, start: int, end: int
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words in ``text[start:end]`` and their character spans."""
    tokens = [
        (match[0].lower().removesuffix(".0"), match.span())
        for match in _WORD_PATTERN.finditer(text, start, end)
    ]
    filtered = [(word, span) for word, span in tokens if word not in _IGNORED_WORDS]
    return [_CANONICAL_SPELLINGS.get(word, word) for word, _ in filtered], [
        span for _, span in filtered
    ]


def _encode_words(words: Sequence[str], padding: str) -> bytes:
    """Encode words as fixed-width hashes, so a version digit carries the same weight as a long word.

    Zstandard finds no matches at the very ends of its inputs, so both ends are padded.
    """
    return b"".join(
        hashlib.blake2s(word.encode(), digest_size=8).digest()
        for word in [padding, *words, padding * 2]
    )


def _find_candidate_blocks(text: str, keyword_pattern: str) -> list[list[int]]:
    blocks: list[list[int]] = []
    for keyword in re.finditer(keyword_pattern, text):
        if not blocks or keyword.start() - KEYWORD_CONTEXT_CHARS > blocks[-1][1]:
            blocks.append([max(keyword.start() - KEYWORD_CONTEXT_CHARS, 0), 0])
        blocks[-1][1] = keyword.end() + KEYWORD_CONTEXT_CHARS
    return blocks


class _Match(NamedTuple):
    """A template's word range within a block; ``quality`` is the number of matching words minus the differences."""

    quality: int
    first: int
    end: int
    template: LicenseTemplate
    saving: float
    missing: list[str]
    added: list[str]

    @property
    def wording(self) -> str:
        changed = {*self.missing, *self.added}
        number_changed = all(
            any(word[0].isdigit() for word in words)
            for words in (self.missing, self.added)
        )
        return (
            "altered"
            if number_changed or changed & RESTRICTION_WORDS
            else "reworded" if changed else "exact"
        )


def _match_sort_key(match: _Match) -> tuple:
    return (
        match.quality,
        LICENSE_CATEGORIES.index(match.template.terms),
        match.template.license,
        match.first,
    )


class Finding(NamedTuple):
    """A license detected in a text. See ``scan_licenses`` for the fields."""

    license: str
    terms: str
    start: int
    end: int
    saving: float
    wording: str
    missing: list[str]
    added: list[str]


def _iter_top_level_findings(
    text: str, findings: Sequence[tuple[Finding, LicenseTemplate]]
) -> Iterator[tuple[Finding, int]]:
    """Yield each finding that is not part of another license, with the end offset of its own license.

    Licenses mentioned inside a full license text are skipped, as is a copyright line directly above a notice or full text.
    """
    full_text_end = 0
    for (finding, template), (next_finding, next_template) in pairwise(
        [*findings, (None, None)]
    ):
        is_header = (
            finding.license == ALL_RIGHTS_RESERVED
            and next_finding
            and next_finding.start - finding.end < KEYWORD_CONTEXT_CHARS
        )
        if is_header and (
            next_template.closing
            or len(next_template.text.split()) >= FUZZY_MATCH_MIN_WORDS
        ):
            continue
        if template.closing:
            closing_pattern = re.compile(
                r"\W+".join(re.findall(r"\w+", template.closing)), re.IGNORECASE
            )
            closing_match = closing_pattern.search(
                text, finding.end, finding.start + MAX_FULL_TEXT_CHARS
            )
            full_text_end = closing_match.end() if closing_match else finding.end
            yield finding, full_text_end
        elif finding.start >= full_text_end:
            yield finding, finding.end


def _apply_adjacent_restrictions(finding: Finding, before: str, after: str) -> Finding:
    """Tighten the finding's terms if the sentence ``before`` or ``after`` its license adds a restriction."""
    preceding, following = (
        [s for s in _SENTENCE_END_PATTERN.split(context) if _WORD_PATTERN.search(s)]
        for context in (before, after)
    )
    restrictions = " ".join(
        filter(_RESTRICTION_PATTERN.search, [*preceding[-1:], *following[:1]])
    )
    terms = (
        "noncommercial"
        if re.search(r"(?i)commercial|\b(?:sell|sold|resale)\b", restrictions)
        else "proprietary"
    )
    if not restrictions or LICENSE_CATEGORIES.index(
        finding.terms
    ) >= LICENSE_CATEGORIES.index(terms):
        return finding
    return finding._replace(
        terms=terms,
        wording="altered",
        added=finding.added + _tokenize(restrictions, 0, len(restrictions))[0],
    )


def _compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=6,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _CompiledTemplate:
    """A tokenized template and its dictionary compressor, used to score and diff blocks."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.template = template
        self.words, _ = _tokenize(template.text, 0, len(template.text))
        self._compressor, encoded = _compressor(
            _encode_words(self.words, "<")
        ), _encode_words(self.words, ">")
        self._best_saving = max(
            len(baseline_compressor.compress(encoded))
            - len(self._compressor.compress(encoded)),
            1,
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on a block as a fraction of the bytes saved on the template's own text."""
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._best_saving

    def confirm(
        self, words: Sequence[str], offset: int, saving: float
    ) -> _Match | None:
        """Align the template with ``words`` and return its position and differences, or None if it differs too much."""
        runs = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).get_matching_blocks()[:-1]
        # Trim short runs at either end: words outside the notice can match by chance.
        while len(runs) > 1 and runs[0].size < min(
            4, runs[1].b - runs[0].b - runs[0].size
        ):
            runs.pop(0)
        while len(runs) > 1 and runs[-1].size < min(
            4, runs[-1].b - runs[-2].b - runs[-2].size
        ):
            runs.pop()
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        matched_in_template = {run.a + i for run in runs for i in range(run.size)}
        matched_in_block = {run.b + i for run in runs for i in range(run.size)}
        missing = [
            word for i, word in enumerate(self.words) if i not in matched_in_template
        ]
        added = [words[i] for i in range(start, end) if i not in matched_in_block]
        num_differences = len(missing) + len(added)
        if (
            num_differences
            > (len(self.words) >= FUZZY_MATCH_MIN_WORDS)
            * len(self.words)
            * MAX_DIFFERENCE_RATIO
        ):
            return None
        return _Match(
            len(matched_in_block) - num_differences,
            offset + start,
            offset + end,
            self.template,
            saving,
            missing,
            added,
        )


class LicenseScanner:
    """Reusable scanner that matches texts against license templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        keyword_pattern: str = KEYWORD_PATTERN,
    ):
        self._plain = _compressor()
        self._cues = keyword_pattern
        self._references = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._longest = int(
            max(len(compiled.words) for compiled in self._references)
            * (1 + MAX_DIFFERENCE_RATIO)
        )

    def scan(self, text: str) -> Iterator[Finding]:
        """Yield the non-overlapping findings in a text, in order of position."""
        findings = [
            *_iter_top_level_findings(text, list(self._wordings(text))),
            (None, None),
        ]
        previous_end = 0
        for (finding, end), (next_finding, _) in pairwise(findings):
            context_end = min(
                next_finding.start if next_finding else len(text),
                end + KEYWORD_CONTEXT_CHARS,
            )
            before = text[
                max(previous_end, finding.start - KEYWORD_CONTEXT_CHARS) : finding.start
            ]
            yield _apply_adjacent_restrictions(finding, before, text[end:context_end])
            previous_end = end

    def _wordings(self, text: str) -> Iterator[tuple[Finding, LicenseTemplate]]:
        for start, end in _find_candidate_blocks(text, self._cues):
            words, spans = _tokenize(text, start, end)
            for match in sorted(
                self._best_matches(words), key=lambda match: match.first
            ):
                span = (spans[match.first][0], spans[match.end - 1][1])
                changes = (match.missing, match.added)
                finding = Finding(
                    *match.template[:2],
                    *span,
                    min(match.saving, 1.0),
                    match.wording,
                    *changes,
                )
                yield finding, match.template

    def _best_matches(self, words: list[str]) -> Iterator[_Match]:
        """Yield the best non-overlapping matches. Search windows overlap so that any notice fits entirely in one."""
        window_starts = range(0, max(len(words) - self._longest, 1), self._longest)
        matches = [
            match
            for start in window_starts
            for match in self._matches(words, start, start + 2 * self._longest)
        ]
        covered: set[int] = set()
        for match in sorted(matches, key=_match_sort_key, reverse=True):
            if covered.isdisjoint(range(match.first, match.end)):
                covered.update(range(match.first, match.end))
                yield match

    def _matches(self, words: list[str], start: int, end: int) -> Iterator[_Match]:
        """Yield the best match in a window, then search the remaining ranges before and after it."""
        pending = [(start, min(end, len(words)), self._references)]
        while pending:
            start, end, candidates = pending.pop()
            ranking = self._rank(words[start:end], candidates)
            for batch_start in range(0, len(ranking), WINNERS):
                batch = ranking[batch_start : batch_start + WINNERS]
                confirmed = [
                    candidate.confirm(words[start:end], start, saving)
                    for saving, candidate in batch
                ]
                if best := max(
                    filter(None, confirmed), key=_match_sort_key, default=None
                ):
                    yield best
                    shortlist = [candidate for _, candidate in ranking]
                    pending += [
                        (start, best.first, shortlist),
                        (best.end, end, shortlist),
                    ]
                    break

    def _rank(
        self, words: list[str], candidates: Sequence[_CompiledTemplate]
    ) -> list[tuple[float, _CompiledTemplate]]:
        """Return the candidates that reach the minimum saving on ``words``, sorted by estimated bytes saved, descending."""
        block = _encode_words(words, ">")
        baseline_size = len(self._plain.compress(block))
        savings = [
            (candidate.saving(block, baseline_size), candidate)
            for candidate in candidates
        ]
        eligible = [
            (saving, candidate)
            for saving, candidate in savings
            if saving >= MIN_COMPRESSION_SAVING
        ]
        return sorted(eligible, key=lambda entry: -entry[0] * len(entry[1].words))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``findings``, their distinct ``licenses`` and the strictest of their ``terms``.

    A finding holds its license and terms, its code point offsets ``start`` and ``end`` (exclusive), its template's
    compression ``saving``, the ``missing`` and ``added`` words, and a ``wording`` of 'exact', 'reworded' or, if
    the changes affect what is permitted, 'altered'. Custom templates need a ``keyword_pattern`` that occurs in them.

    A restriction in the sentence before or after a license also marks it as altered and tightens its terms. The
    'All rights reserved' in a notice's copyright line is not reported separately. A full license text is matched
    by its heading only, and licenses mentioned before its closing phrase are not reported separately.

    Texts are scanned in full, without a shuffle. Null and empty texts have no findings, and a text without
    findings has null terms. When templates overlap, the one with the most matching words wins; ties go to the
    stricter terms, then to the license that sorts last. Duplicate rows and null ids pass through,
    empty input gives empty output, and other columns are ignored.
    """
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.StringArray) -> list[pa.Array]:
        scanner = LicenseScanner(templates, keyword_pattern)
        keyword_mask = pc.match_substring_regex(texts, keyword_pattern).to_pylist()
        findings = [
            list(scanner.scan(texts[i].as_py())) if has_keyword else []
            for i, has_keyword in enumerate(keyword_mask)
        ]
        return [pa.array(findings, findings_type)]

    scanned = map_texts(
        select_texts(docs, id_col, text_col),
        scan_batch,
        f"findings {_FINDINGS_SCHEMA}",
        _CHUNK_BYTES,
    )
    terms_by_strictness = F.array_intersect(
        F.lit(list(reversed(LICENSE_CATEGORIES))), "findings.terms"
    )
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("findings.license")),
            "terms": F.get(terms_by_strictness, 0),
        }
    )
