"""Build a CRF graph of the candidate tokens for name, address and number entities."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm.arrays import (
    lengths_to_offsets,
    dense_ids,
    flatten_to_bytes,
    hash_pairs,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary,
)
from pricelake.llm.crf import Graph
from pricelake.llm.words import hash_spans

Span = tuple[str, int, int]

SMALL, CAPITALISED, CAPITALS, DIGITS = range(4)
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
LOWERCASE_BYTE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_CAPITAL = np.array([chr(code_point).isupper() for code_point in range(0x20000)])
# Lead byte to sequence length for UTF-8 punctuation and symbols.
PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}
# Separators allowed between tokens of the same entity.
JOINING_SEPARATORS = (" ", "-", ".", "/", "'", "’", " (", ") ")
# Padding tokens on both sides stop context windows from crossing text boundaries.
OPENING, CLOSING = b" qz qz qz\n", b"\nqz qz "
# Minimum token length for skip edges, in characters or bytes. The byte threshold admits two-ideograph names.
SHORTEST_LINKED_TOKEN = 3
SHORTEST_LINKED_BYTES = 6
# Cue phrases that can precede a lowercase name, and the maximum length of that name in tokens.
CUES = (
    *"mr mrs ms dr prof dear sincerely regards name: patient: herr herrn frau monsieur madame mme señor señora".split(),
    *(
        "sr",
        "my name is",
        "his name is",
        "her name is",
        "mein name ist",
        "m appelle",
        "me llamo",
    ),
)
MAX_CUE_DISTANCE = 4
# Normalise variants of the same name: accents, ASCII transliterations, and a plural or possessive s.
STEMMING_RULES = {r"\p{Mn}": "", "ß": "ss", "([aou])e": r"\1", r"(\pL{3})s$": r"\1"}


class Mentions:
    """Skip-chain CRF graph over candidate entity tokens, where a token is a run of letters and digits.

    Nodes are anchors (tokens that start with a capital or digit, or follow one of ``CUES``) and their repeats:
    other tokens in the same text that match an anchor after lowercasing and ``STEMMING_RULES``. Skip edges link
    each node to its first matching anchor in a star, so any two mentions of a name are at most two hops apart.
    Chain edges link adjacent nodes unless exactly one is lowercase. Edges that touch a lowercase token have
    separate potentials, since most such tokens are ordinary words.
    """

    def __init__(self, texts: list[str], known_spans: list[list[Span]]):
        self._data, self._byte_bounds = flatten_to_bytes(
            pa.array(texts, pa.large_string()), OPENING, CLOSING
        )
        self._continuations = np.flatnonzero(self._data >> 6 == 2)
        self._origins = self._code_points(self._byte_bounds) + len(OPENING)
        starts, ends = self._tokens()
        classes = self._classes(starts)
        words = hash_spans(LOWERCASE_BYTE_TABLE[self._data], starts, ends - starts)
        token_offsets = np.searchsorted(starts, self._byte_bounds)
        text_ids = lengths_to_segment_ids(np.diff(token_offsets))
        is_padding = np.zeros(len(starts), bool)
        is_padding[token_offsets[:-1, None] + [0, 1, 2]] = is_padding[
            token_offsets[1:, None] - [1, 2]
        ] = True

        is_lower = classes == SMALL
        is_anchor = (
            ~is_lower | self._follows_cue(words, is_lower, starts, ends)
        ) & ~is_padding
        hubs = self._hubs(starts, ends, text_ids, is_anchor, is_padding)
        is_node = is_anchor | (hubs >= 0)
        nodes = np.flatnonzero(is_node)
        self._starts, self._ends = self._code_points(starts[nodes]), self._code_points(
            ends[nodes]
        )
        self._owners = text_ids[nodes]

        left_sep, right_sep = (
            self._gaps_before(indices, starts, ends) for indices in (nodes, nodes + 1)
        )
        is_joining = np.isin(left_sep, _hash_strings(JOINING_SEPARATORS))
        self._continues = (
            is_joining & is_node[nodes - 1] & (is_lower[nodes - 1] == is_lower[nodes])
        )
        self._is_known = (
            self.labels(
                [
                    [("", *span[1:]) for span in text_spans]
                    for text_spans in known_spans
                ],
                [""],
            )
            > 0
        )

        length_caps = np.array([0, 2, 2, 12])[classes]
        shapes = (classes + 4 * np.minimum(ends - starts, length_caps)).astype(
            np.uint64
        )
        # Use separate weights for capitalised words, digits, lowercase repeats and lowercase words after a cue.
        node_types = np.where(
            is_lower[nodes], 2 + is_anchor[nodes], classes[nodes] == DIGITS
        ).astype(np.uint64)
        templates = [
            [],
            [shapes[nodes]],
            [words[nodes]],
            [left_sep],
            [right_sep],
            [words[nodes - 1], left_sep],
            [words[nodes - 2], words[nodes - 1], left_sep],
            [words[nodes - 2], shapes[nodes - 1], left_sep],
            [words[nodes - 3], words[nodes - 2], shapes[nodes - 1], left_sep],
            [right_sep, words[nodes + 1]],
            [right_sep, shapes[nodes + 1], words[nodes + 2]],
            [shapes[nodes - 1], left_sep, shapes[nodes]],
            [shapes[nodes], right_sep, shapes[nodes + 1]],
            [self.labels(known_spans, ["card", "phone"]).astype(np.uint64)],
        ]
        features = np.array(
            [
                _combine_hashes(node_types + 4 * index, parts)
                for index, parts in enumerate(templates)
            ]
        )
        # Score repeats by their word and edges only, so that a name is recognised again in any context.
        features[3:, ~is_anchor[nodes]] = features[2, ~is_anchor[nodes]]
        chain_targets = np.flatnonzero(self._continues)
        skip_targets = np.flatnonzero((hubs[nodes] >= 0) & (hubs[nodes] != nodes))
        skip_edges = np.array(
            [np.searchsorted(nodes, hubs[nodes[skip_targets]]), skip_targets]
        )
        edges = [
            (pairs, is_lower[nodes[pairs]].any(axis=0))
            for pairs in (np.array([chain_targets - 1, chain_targets]), skip_edges)
        ]
        lowercase_edges = tuple(pairs[:, has_lower] for pairs, has_lower in edges)
        self.graph = Graph(
            features,
            *(pairs[:, ~has_lower] for pairs, has_lower in edges),
            lowercase_edges,
            ~is_anchor[nodes]
        )

    def labels(self, spans: list[list[Span]], entity_types: list[str]) -> np.ndarray:
        """Label each node with the 1-based entity type index of the span it starts in, or 0 if there is none."""
        global_spans = [
            (text_start + start, text_start + end, entity_types.index(entity_type) + 1)
            for text_start, text_spans in zip(self._origins, spans)
            for entity_type, start, end in text_spans
            if entity_type in entity_types and start < end
        ]
        starts, ends, span_labels = np.array(global_spans, np.int64).reshape(-1, 3).T
        first_nodes = np.searchsorted(self._starts, starts)
        labels = np.zeros(len(self._starts), np.int64)
        counts = np.searchsorted(self._starts, ends) - first_nodes
        labels[concat_ranges(first_nodes, counts)] = np.repeat(span_labels, counts)
        return labels

    def spans(self, labels: np.ndarray, entity_types: list[str]) -> list[list[Span]]:
        """Decode node labels into spans, merging chained nodes of the same type and excluding known spans."""
        labels = np.where(self._is_known, 0, labels)
        is_start = ~self._continues | (labels != np.roll(labels, 1))
        first_nodes = np.flatnonzero(is_start & (labels > 0))
        last_nodes = np.flatnonzero(np.roll(is_start, -1) & (labels > 0))
        text_starts = self._origins[self._owners[first_nodes]]
        fields = (
            labels[first_nodes],
            self._starts[first_nodes] - text_starts,
            self._ends[last_nodes] - text_starts,
        )
        all_spans = [
            (entity_types[label - 1], start, end)
            for label, start, end in zip(*(field.tolist() for field in fields))
        ]
        offsets = lengths_to_offsets(
            np.bincount(self._owners[first_nodes], minlength=len(self._origins) - 1)
        )
        return [all_spans[start:end] for start, end in zip(offsets, offsets[1:])]

    def _tokens(self) -> tuple[np.ndarray, np.ndarray]:
        in_word = IS_WORD_BYTE[self._data]
        for lead_byte, length in PUNCTUATION_LEAD_BYTES.items():
            in_word[
                np.flatnonzero(self._data == lead_byte)[:, None] + np.arange(length)
            ] = False
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def _classes(self, starts: np.ndarray) -> np.ndarray:
        first = self._data[starts].astype(np.int32)
        second = self._data[starts + 1]
        code_points = np.where(
            first < 0x80,
            first,
            (first & np.where(first < 0xF0, 0x1F, 0x07)) << 6 | second & 0x3F,
        )
        for offset, lead_byte in ((2, 0xE0), (3, 0xF0)):
            incomplete = np.flatnonzero(first >= lead_byte)
            code_points[incomplete] = (
                code_points[incomplete] << 6
                | self._data[starts[incomplete] + offset] & 0x3F
            )
        case_classes = np.where(second - np.uint8(ord("A")) < 26, CAPITALS, CAPITALISED)
        return np.where(
            first <= ord("9"),
            DIGITS,
            IS_CAPITAL.take(code_points, mode="clip") * case_classes,
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def _gaps_before(
        self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return hash_spans(
            self._data, ends[tokens - 1], starts[tokens] - ends[tokens - 1]
        )

    def _follows_cue(
        self,
        words: np.ndarray,
        is_lower: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Flag tokens that follow a cue directly or via joined lowercase tokens, within ``MAX_CUE_DISTANCE``."""
        follows_cue = np.zeros(len(words), bool)
        for cue in CUES:
            first_word, *remaining_words = _hash_strings(tuple(cue.rstrip(":").split()))
            next_tokens = np.flatnonzero(words == first_word) + 1
            for word in remaining_words:
                next_tokens = next_tokens[words[next_tokens] == word] + 1
            if cue.endswith(":"):
                next_tokens = next_tokens[self._data[ends[next_tokens - 1]] == ord(":")]
            follows_cue[next_tokens] = True
        for _ in range(MAX_CUE_DISTANCE - 1):
            next_tokens = np.flatnonzero((follows_cue & is_lower)[:-1]) + 1
            follows_cue[
                next_tokens[
                    np.isin(
                        self._gaps_before(next_tokens, starts, ends),
                        _hash_strings(JOINING_SEPARATORS),
                    )
                ]
            ] = True
        return follows_cue

    def _hubs(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        text_ids: np.ndarray,
        is_anchor: np.ndarray,
        is_padding: np.ndarray,
    ) -> np.ndarray:
        """Return, for each token, the index of the first anchor in its text with the same stem, or -1."""
        segments = to_binary(
            self._data, np.append(0, np.column_stack([starts, ends]))
        ).view(pa.string())
        tokens = segments.take(np.arange(1, len(segments), 2))
        n_chars = pc.utf8_length(tokens).to_numpy()
        has_min_length = (n_chars >= SHORTEST_LINKED_TOKEN) | (
            ends - starts >= SHORTEST_LINKED_BYTES
        )
        linkable = np.flatnonzero(has_min_length & ~is_padding)
        hubs = np.full(len(starts), -1)
        keys = text_ids[linkable] << 32 | _stem_ids(tokens.take(linkable))
        matches = pc.index_in(keys, pa.array(keys[is_anchor[linkable]]))
        hubs[linkable] = (
            pa.array(linkable[is_anchor[linkable]])
            .take(matches)
            .fill_null(-1)
            .to_numpy()
        )
        return hubs


@cache
def _hash_strings(strings: tuple[str, ...]) -> np.ndarray:
    data, offsets = flatten_to_bytes(pa.array(strings))
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _stem_ids(tokens: pa.Array) -> np.ndarray:
    """Map tokens to integer stem IDs. Each distinct token is stemmed only once."""
    encoded = pc.dictionary_encode(tokens)
    stems = pc.utf8_lower(pc.utf8_normalize(encoded.dictionary, "NFKD"))
    for pattern, replacement in STEMMING_RULES.items():
        stems = pc.replace_substring_regex(stems, pattern, replacement)
    return dense_ids(stems)[encoded.indices.to_numpy()]


def _combine_hashes(hashes: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    for part in parts:
        hashes = hash_pairs(hashes, part)
    return hashes
