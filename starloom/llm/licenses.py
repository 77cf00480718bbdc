"""License scanning with a suffix automaton of license templates.

Each file's words are streamed through the automaton, which returns the longest template substring
ending at each word. Long matches that appear in order in both the file and the template are
chained, so a notice is still detected when names, years or list numbers have been inserted. The
automaton is broadcast and the files are scanned in a single pass, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import lengths_to_offsets, find_runs
from starloom.llm.license_texts import TEMPLATES, LicenseTemplate
from starloom.llm.suffix_automaton import SuffixAutomaton
from starloom.llm.tasks import annotate, to_list_array
from starloom.llm.words import PUNCTUATION_TABLE, TokenizedTexts, window_hashes

# Minimum length of a chainable match, and maximum gap between chained matches, both in words.
MIN_MATCH_WORDS = 3
MAX_GAP = 20
# Limits the broadcast size. This is several times the total length of all widely used licenses.
MAX_TEMPLATE_WORDS = 500_000

_LICENSES_SCHEMA = (
    "array<struct<label:string,template:string,coverage:double,"
    "first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
)


class _MatchChain(NamedTuple):
    """Chained matches over file words ``[first, end)``, ending at template offset ``reached``."""

    first: int
    end: int
    template: int
    reached: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and the ``licenses`` detected in each text, ordered by start position.

    Each match has a ``label``, a ``template`` name, the fraction of the template covered, and a
    zero-based, end-exclusive span in both words and code points. Text is split on non-alphanumeric
    ASCII characters, and A-Z is lowercased. Every occurrence of an exact phrase is reported. Where
    longer templates overlap, only the best match is kept, with ties broken by template order.

    A null or empty text has no words and no licenses. Texts are never truncated. Each input row,
    including duplicates, produces one output row. Other columns are preserved unless an output
    column of the same name overwrites them. Empty input returns an empty DataFrame.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(_LicenseScanner(templates))
    schema = f"n_words bigint, licenses {_LICENSES_SCHEMA}"
    return annotate(docs, text_col, lambda texts: scanner_bc.value.scan(texts), schema)


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._templates = list(templates)
        texts = pa.array([template.text for template in templates], pa.string())
        words = TokenizedTexts(texts, PUNCTUATION_TABLE)
        if len(words.starts) > MAX_TEMPLATE_WORDS or (words.counts < 2).any():
            raise ValueError(
                f"templates need two words each, and {MAX_TEMPLATE_WORDS} at most"
            )
        hashes = words.hashes()
        vocabulary, tokens = np.unique(hashes, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._pairs = pd.Index(np.unique(window_hashes(hashes, 2)))
        self._sizes = words.counts.tolist()
        sequences = np.split(tokens, words.bounds[1:-1])
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])

    def scan(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, PUNCTUATION_TABLE)
        streams = self._streams(words)
        hits = [
            (text_id, *chain)
            for text_id, *stream in streams
            for chain in self._find(*stream)
        ]
        text_ids, first, end, template_ids, _, covered = (
            np.array(hits, np.int64).reshape(-1, 6).T
        )
        templates = [self._templates[template_id] for template_id in template_ids]
        fields = {
            "label": pa.array([template.label for template in templates], pa.string()),
            "template": pa.array(
                [template.name for template in templates], pa.string()
            ),
            "coverage": covered / np.array(self._sizes, np.int64)[template_ids],
            "first_word": first - words.bounds[text_ids],
            "end_word": end - words.bounds[text_ids],
            "start": words.code_points(text_ids, words.starts[first]),
            "end": words.code_points(text_ids, words.ends[end - 1]),
        }
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        licenses = to_list_array(offsets, pa.record_batch(fields).to_struct_array())
        return {"n_words": words.counts, "licenses": licenses}

    def _streams(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[int], list[int]]]:
        """Yield ``(text index, positions, tokens)`` for words that are part of a template bigram.

        Any other word can only end a match, so each run of them is collapsed to one unknown token.
        """
        hashes = words.hashes()
        bigram_starts = np.flatnonzero(
            self._pairs.get_indexer(window_hashes(hashes, 2)) >= 0
        )
        in_bigram = np.zeros(len(hashes), bool)
        in_bigram[bigram_starts] = in_bigram[bigram_starts + 1] = True
        positions = np.flatnonzero(in_bigram | np.roll(in_bigram, 1))
        tokens = np.where(
            in_bigram[positions], self._vocabulary.get_indexer(hashes[positions]), -1
        )
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        for start, length in zip(*find_runs(text_ids)):
            span = slice(start, start + length)
            yield text_ids[start], positions[span].tolist(), tokens[span].tolist()

    def _find(self, positions: list[int], tokens: list[int]) -> list[_MatchChain]:
        exact_matches, candidates = [], []
        for template_id, matches in self._matches(positions, tokens).items():
            min_words = (
                self._templates[template_id].min_coverage * self._sizes[template_id]
            )
            if self._templates[template_id].min_coverage == 1:
                exact_matches += [
                    match for match in matches if match.covered >= min_words
                ]
            elif sum(match.covered for match in matches) >= min_words:
                candidates += [
                    c for c in _chain_matches(matches) if c.covered >= min_words
                ]
        # Rank by template words missed minus words covered, so the best match comes first.
        candidates.sort(
            key=lambda c: (self._sizes[c.template] - 2 * c.covered, c.template, c.first)
        )
        used_positions, selected = set(), []
        for chain in candidates:
            if used_positions.isdisjoint(range(chain.first, chain.end)):
                used_positions.update(range(chain.first, chain.end))
                selected.append(chain)
        return sorted(exact_matches + selected)

    def _matches(
        self, positions: list[int], tokens: list[int]
    ) -> dict[int, list[_MatchChain]]:
        """Return each template's maximal matches that reach ``MIN_MATCH_WORDS`` or cover it all."""
        automaton, match_lengths = self._automaton, {}
        for position, (state, length) in zip(
            positions, automaton.matching_statistics(tokens)
        ):
            for seed_len in range(2, min(length, MIN_MATCH_WORDS) + 1):
                for template_id, offset in automaton.ends[
                    automaton.shortened(state, seed_len)
                ]:
                    if (
                        seed_len == MIN_MATCH_WORDS
                        or seed_len == self._sizes[template_id]
                    ):
                        prev_len = match_lengths.pop(
                            (template_id, offset - 1, position), seed_len - 1
                        )
                        match_lengths[template_id, offset, position + 1] = prev_len + 1
        matches = defaultdict(list)
        for (template_id, offset, end), length in match_lengths.items():
            matches[template_id].append(
                _MatchChain(end - length, end, template_id, offset, length)
            )
        return matches


def _chain_matches(matches: list[_MatchChain]) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. Input must be sorted by ``end``."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = match
        for previous in reversed(chains):
            if match.first - previous.end > MAX_GAP:
                break
            gain = min(
                match.covered,
                match.end - previous.end,
                match.reached - previous.reached,
            )
            template_gap = match.reached - match.covered - previous.reached
            if (
                gain > 0
                and template_gap <= MAX_GAP
                and previous.covered + gain > best.covered
            ):
                best = match._replace(
                    first=previous.first, covered=previous.covered + gain
                )
        chains.append(best)
    return chains
