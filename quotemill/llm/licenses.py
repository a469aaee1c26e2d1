"""License notice detection using conditional compression.

A text block that contains a template compresses much better with that template as its zstandard dictionary than
without it. Templates are ranked by bytes saved, and the candidates are verified with an exact word-level diff,
because `version 2` and `version 3` compress almost identically.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm.license_templates import CUES, DECISIVE_WORDS, TEMPLATES, Template

FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NEGATIONS = ("not", "never")
# Margin for extra words around a notice.
_SPARE_WORDS = 3
# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text. Most true
# matches exceed 75%, but score far lower in a block that repeats their phrases and so already compresses well.
_WINNING_SHARE = 0.1
_DICTIONARY_BYTES = 4_096
_MIN_REPORTED_SIMILARITY = 0.7
_BLOCK_CACHE_SIZE = 1_024


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = CUES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan the full text of each (doc_id, text) row and return its license `findings`, ordered by position.

    Each finding has the best-matching `license`, its character range [`start`, `end`), the `saved_bytes`, the
    word-level `similarity` to the template, and the `missing_words` and `added_words`. It is `confirmed` if the
    similarity is at least `min_similarity`, no decisive word differs and no negation precedes it; other findings
    are partial matches for manual review. Matching ignores case, punctuation and line breaks, and ties go to the
    first template. Null and empty texts have no findings, and duplicate rows are scanned separately.
    Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    cue_pattern = "|".join(map(re.escape, cues))
    for template in templates:
        if not re.search(cue_pattern, template.wording, re.IGNORECASE):
            raise ValueError(
                f"No cue would lead to this template of {template.license}: {template.wording}"
            )

    @arrow_udf(from_arrow_type(pa.list_(FINDING_TYPE)))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, cue_pattern, min_similarity)
        for texts in batches:
            cue_mask = pc.match_substring_regex(
                texts, cue_pattern, ignore_case=True
            ).to_pylist()
            findings = [
                scanner.findings(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ]
            yield pa.array(findings, pa.list_(FINDING_TYPE))

    return docs.select(
        "doc_id", scan_batches(col("text").cast("string")).alias("findings")
    )


class _CompiledTemplate:
    """A tokenized template with its dictionary compressor."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = _WORD_PATTERN.findall(template.wording.lower())
        self.compressor = _build_compressor(_encode_for_compression(self.words))
        self.own_saving = len(
            _build_compressor().compress(_encode_for_compression(self.words))
        ) - self.size(_encode_for_compression(self.words))

    def size(self, block: bytes) -> int:
        return len(self.compressor.compress(block))


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[Template], cue_pattern: str, min_similarity: float
    ):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._cue = re.compile(cue_pattern, re.IGNORECASE)
        self._min_similarity = min_similarity
        self._plain = _build_compressor()
        self._longest = (
            max((len(template.words) for template in self._wordings), default=1)
            + _SPARE_WORDS
        )
        # Upper bound on the distance, in words, from any template word to its nearest cue.
        gaps = [
            len(_WORD_PATTERN.findall(gap))
            for template in templates
            for gap in self._cue.split(template.wording)
        ]
        self._reach = max(gaps, default=0) + _SPARE_WORDS
        self._matches = lru_cache(_BLOCK_CACHE_SIZE)(self._block_matches)

    def findings(self, text: str) -> list[dict]:
        """Return the best non-overlapping matches across all blocks."""
        words = list(_WORD_PATTERN.finditer(text))
        cue_indices = np.searchsorted(
            [word.end() for word in words],
            [cue.start() for cue in self._cue.finditer(text)],
        )
        matches = []
        for start, end in self._blocks(cue_indices.tolist()):
            for score, first, last, finding in self._matches(
                tuple(word[0].lower() for word in words[start:end])
            ):
                span = {
                    "start": words[start + first].start(),
                    "end": words[start + last - 1].end(),
                }
                matches.append((score, finding | span))
        covered, findings = np.zeros(len(text), bool), []
        for _, finding in sorted(matches, key=itemgetter(0), reverse=True):
            if not covered[finding["start"] : finding["end"]].any():
                covered[finding["start"] : finding["end"]] = True
                findings.append(finding)
        return sorted(findings, key=itemgetter("start"))

    def _blocks(self, cue_indices: list[int]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around cues, splitting long ones into blocks whose overlap exceeds any template length."""
        spans = []
        for cue_index in cue_indices:
            if not spans or cue_index - self._reach > spans[-1][1]:
                spans.append([max(cue_index - self._reach, 0), 0])
            spans[-1][1] = cue_index + self._reach + 1
        overlap = 2 * self._longest
        for start, end in spans:
            for block_start in range(start, max(end - overlap, start + 1), overlap):
                yield block_start, min(block_start + 2 * overlap, end)

    def _block_matches(
        self, words: tuple[str, ...]
    ) -> list[tuple[int, int, int, dict]]:
        """Rank templates by bytes saved on a block, then diff the candidates against it word by word."""
        block = _encode_for_compression(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - template.size(block), template)
            for template in self._wordings
        ]
        vocabulary, matches = set(words), []
        for saved_bytes, template in sorted(savings, key=itemgetter(0), reverse=True):
            max_edits = int((1 - _MIN_REPORTED_SIMILARITY) * len(template.words))
            if saved_bytes < _WINNING_SHARE * template.own_saving:
                continue
            if sum(word not in vocabulary for word in template.words) > max_edits:
                continue
            for first, last, edits in _find_fuzzy_matches(
                template.words, words, max_edits
            ):
                finding = self._compared(template, words, first, last, edits) | {
                    "saved_bytes": saved_bytes
                }
                matches.append((len(template.words) - 3 * edits, first, last, finding))
        return matches

    def _compared(
        self,
        template: _CompiledTemplate,
        words: tuple[str, ...],
        first: int,
        last: int,
        edits: int,
    ) -> dict:
        missing, added = [], [
            word for word in words[max(first - 1, 0) : first] if word in _NEGATIONS
        ]
        matched_words = words[first:last]
        opcodes = SequenceMatcher(
            a=template.words, b=matched_words, autojunk=False
        ).get_opcodes()
        for tag, template_start, template_end, match_start, match_end in opcodes:
            if tag != "equal":
                missing += template.words[template_start:template_end]
                added += matched_words[match_start:match_end]
        similarity = 1 - edits / len(template.words)
        has_decisive_diff = any(
            word in DECISIVE_WORDS or not word.isalpha() for word in missing + added
        )
        return {
            "license": template.license,
            "confirmed": similarity >= self._min_similarity and not has_decisive_diff,
            "similarity": similarity,
            "missing_words": missing,
            "added_words": added,
        }


def _encode_for_compression(words: Sequence[str]) -> bytes:
    # zstandard stores a block uncompressed unless it shrinks by a few percent. The padding guarantees that gain.
    return f" {' '.join(words)} {'.' * (32 + len(words))}".encode()


def _build_compressor(template_bytes: bytes = b"") -> zstandard.ZstdCompressor:
    """Build a compressor with the template as its raw dictionary and all other settings fixed.

    zstandard sizes its tables based on the dictionary, so all dictionaries are padded to the same length. Setting a
    target length leaves literals uncompressed, so a template's savings barely depend on the surrounding text.
    """
    dictionary = zstandard.ZstdCompressionDict(
        template_bytes.rjust(_DICTIONARY_BYTES, b"\0"), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=17,
        hash_log=13,
        chain_log=12,
        min_match=7,
        target_length=1,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _find_fuzzy_matches(
    pattern: Sequence[str], words: Sequence[str], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each range [first, last) within `max_edits` word edits of the pattern, with its edit distance.

    Only end positions where the distance is a local minimum are reported.
    """
    words = np.array(words, object)
    edits = _compute_edit_distances(pattern, words, np.zeros(len(words) + 1, np.int64))
    is_local_min = (edits < np.append(max_edits + 1, edits[:-1])) & (
        edits <= np.append(edits[1:], max_edits)
    )
    for last in np.flatnonzero(is_local_min & (edits <= max_edits)).tolist():
        reverse_edits = _compute_edit_distances(
            pattern[::-1], words[:last][::-1], np.arange(last + 1)
        )
        yield last - int(reverse_edits.argmin()), last, int(edits[last])


def _compute_edit_distances(
    pattern: Sequence[str], words: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the pattern's edit distance at each end position, given the `costs` of starting at each position."""
    positions = np.arange(len(costs))
    for word in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (words != word))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs
