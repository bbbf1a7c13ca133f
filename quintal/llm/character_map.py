"""Normalization rules, such as NFKC, that a SentencePiece model applies before encoding.

SentencePiece uses the longest match at each position. The tokenizers library reads the same rules
but applies one per grapheme, losing stacked accents and voicing marks, so they are applied here.
"""

import functools
import re

import numpy as np

# Bit masks for the fields of a 32-bit unit in a double-array trie.
_LABEL = 0x800000FF
_HAS_LEAF = 1 << 8
_WIDE_OFFSET = 1 << 9
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """A precompiled charsmap: the trie size, the trie, and null-terminated replacement strings."""

    def __init__(self, compiled: bytes):
        self._compiled = compiled

    def apply(self, text: str) -> str:
        """Apply all normalization rules to the text."""
        parts = self._clusters.split(text)
        parts[::2] = [part.translate(self._single) for part in parts[::2]]
        parts[1::2] = map(self._replace_longest, parts[1::2])
        return "".join(parts)

    def _replace_longest(self, cluster: str) -> str:
        replacements, pos = [], 0
        while pos < len(cluster):
            candidates = (
                cluster[pos : pos + length] for length in range(self._longest, 1, -1)
            )
            key = next(filter(self._rules.__contains__, candidates), cluster[pos])
            replacements.append(self._rules.get(key, key))
            pos += len(key)
        return "".join(replacements)

    @functools.cached_property
    def _rules(self) -> dict[str, str]:
        trie_end = 4 + int.from_bytes(self._compiled[:4], "little")
        units = np.frombuffer(self._compiled[4:trie_end], "<u4").astype(np.int64)
        string_pool = self._compiled[trie_end:]
        labels = np.arange(1, 256)
        bases = np.arange(len(units)) ^ (
            (units >> 10) << np.where(units & _WIDE_OFFSET, 8, 0)
        )

        @functools.cache
        def collect_rules(node: int) -> list[tuple[bytes, str]]:
            base, rules = int(bases[node]), []
            if units[node] & _HAS_LEAF:
                start = units[base] & _VALUE
                rules.append(
                    (b"", string_pool[start : string_pool.index(0, start)].decode())
                )
            for label in labels[(units[base ^ labels] & _LABEL) == labels].tolist():
                rules += [
                    (bytes([label]) + suffix, text)
                    for suffix, text in collect_rules(base ^ label)
                ]
            return rules

        return {key.decode(): text for key, text in collect_rules(0)}

    @functools.cached_property
    def _longest(self) -> int:
        return max(map(len, self._rules), default=1)

    @functools.cached_property
    def _single(self) -> dict[int, str]:
        return {ord(key): text for key, text in self._rules.items() if len(key) == 1}

    @functools.cached_property
    def _clusters(self) -> re.Pattern:
        """Regex that captures the spans where a multi-character rule could match."""
        suffix_chars = "".join(
            sorted({character for key in self._rules for character in key[1:]})
        )
        return re.compile(
            f"(.[{re.escape(suffix_chars)}]+)" if suffix_chars else "((?!))", re.DOTALL
        )
