"""Build the graph used to tag personal data (PII) in text: tokens, their features, chain edges and skip edges."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingmill.llm import batches
from filingmill.llm.skip_chain import Graph

# Word classes that provide context for labelling neighbouring tokens, in English, German, French and Spanish.
WORD_CLASSES = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme sr sra señor señora",
    "greeting": "dear hello hi thanks regards sincerely hallo liebe lieber bonjour hola estimado estimada",
    "role": "name named contact author patient customer employee signed written attn kunde nom nombre",
    "speech": "said says wrote told asked replied lives sagte schrieb écrit dijo",
    "link": "is by at number nr ist est es",
    "street": "street road avenue lane drive boulevard square straße weg platz",
    "street_prefix": "rue calle avenida plaza",
    "identifier": "passport ssn account iban licence policy konto compte cuenta pasaporte",
    "organisation": "inc ltd gmbh company university foundation license bank institute group",
    "given_name": """ahmed alice andrew anna barbara carlos carmen charles claire daniel david elizabeth emily emma
        fatima françois george hans james javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus
        laura linda lucía luis maria marie mark mary michael mohammed olga olivia pablo patricia paul peter pierre
        priya richard robert sarah sophie stefan susan thomas ursula william wolfgang yuki""",
}
N_CLASSES = len(WORD_CLASSES) + 1

NO_WORD, PLAIN, CAPITALISED, CAPITALS, INITIAL, NUMBER, CODE = range(N_SHAPES := 7)
# A token's ending is what follows it: a space, one of these characters, other punctuation, or the end of a line.
TRAILING_PUNCTUATION = (".", ",", ":")
SPACE = 0
OTHER_MARK = len(TRAILING_PUNCTUATION) + 1
LINE_END = len(TRAILING_PUNCTUATION) + 2
N_ENDINGS = len(TRAILING_PUNCTUATION) + 3
N_LENGTH_BUCKETS = 10
PUNCTUATION = string.punctuation + "«»“”‘’„¿¡…"
ATTRIBUTE_CARDINALITIES = {
    "shape": N_SHAPES,
    "class": N_CLASSES,
    "ending": N_ENDINGS,
    "length": N_LENGTH_BUCKETS,
}

# Each template combines (attribute, word position relative to the token) pairs into one feature.
FEATURE_TEMPLATES = (
    (("shape", 0), ("length", 0)),
    (("shape", 0), ("class", 0)),
    (("shape", 0), ("ending", -1)),
    (("shape", 0), ("class", -1)),
    (("shape", 0), ("class", -1), ("ending", -1)),
    (("shape", 0), ("class", -1), ("class", -2)),
    (("shape", 0), ("shape", -1), ("ending", -1)),
    (("shape", 0), ("class", 1), ("ending", 0)),
    (("shape", 0), ("class", 2), ("shape", 1)),
    (("class", 0), ("shape", 1), ("ending", 0)),
)
TEMPLATE_OFFSETS = batches.lengths_to_offsets(
    [
        np.prod([ATTRIBUTE_CARDINALITIES[name] for name, _ in template])
        for template in FEATURE_TEMPLATES
    ]
)
N_FEATURES = int(TEMPLATE_OFFSETS[-1])
CONTEXT_RADIUS = 2

# Edge types: adjacent tokens, adjacent tokens separated by punctuation, and mentions with the same or similar spelling.
CHAIN, BROKEN_CHAIN, SAME, SIMILAR = range(N_EDGE_KINDS := 4)


class Mentions(NamedTuple):
    """A token graph, with each token's byte range in its text and whether it continues from the previous token."""

    graph: Graph
    start: np.ndarray
    end: np.ndarray
    runs_on: np.ndarray


def find_mentions(texts: pa.Array) -> Mentions:
    """Build the mention graph for a batch of complete texts.

    Only street words and words containing an uppercase letter or a digit are PII candidates. Other words have a fixed
    label, so they need no node and only contribute to their neighbours' features. Each mention of a word is linked to
    its previous and first mentions in the same text, which keeps the edge count linear in the text length.
    """
    data, offsets = batches.text_bytes(texts)
    words = batches.split_words(data, offsets)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = _WordAttributes(encoded.dictionary.cast(pa.string()))
    endings = vocab.attributes["ending"][word_ids]
    line_end_indices = np.searchsorted(words.starts, np.flatnonzero(data == 0x0A)) - 1
    endings[line_end_indices[line_end_indices >= 0]] = LINE_END
    endings[words.text_offsets[words.text_offsets > 0] - 1] = LINE_END

    nodes = np.flatnonzero(vocab.is_open[word_ids])
    doc_ids = np.searchsorted(words.text_offsets, nodes, "right") - 1
    context = {}
    for distance in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1):
        positions = nodes + distance
        in_bounds = (positions >= words.text_offsets[doc_ids]) & (
            positions < words.text_offsets[doc_ids + 1]
        )
        positions = np.where(in_bounds, positions, nodes)
        for name in ("shape", "class", "length"):
            context[name, distance] = (
                vocab.attributes[name][word_ids[positions]] * in_bounds
            )
        context["ending", distance] = np.where(in_bounds, endings[positions], LINE_END)
    features = [
        offset
        + np.ravel_multi_index(
            [context[key] for key in template],
            [ATTRIBUTE_CARDINALITIES[name] for name, _ in template],
        )
        for template, offset in zip(FEATURE_TEMPLATES, TEMPLATE_OFFSETS)
    ]

    node_word_ids = word_ids[nodes]
    is_adjacent = (np.diff(nodes, prepend=-2) == 1) & (context["shape", -1] != NO_WORD)
    follows_initial = (context["shape", -1] == INITIAL) & (
        context["ending", -1] == 1 + TRAILING_PUNCTUATION.index(".")
    )
    is_continuation = is_adjacent & ((context["ending", -1] == SPACE) | follows_initial)
    edges = _build_edges(
        is_adjacent,
        is_continuation,
        doc_ids,
        vocab.spelling[node_word_ids],
        vocab.likeness[node_word_ids],
    )
    start = words.starts[nodes] - offsets[doc_ids] + vocab.lead[node_word_ids]
    return Mentions(
        Graph(np.stack(features), doc_ids, *edges),
        start,
        start + vocab.n_bytes[node_word_ids],
        is_continuation,
    )


class _WordAttributes:
    """Attributes of each distinct word. A word's token excludes surrounding punctuation and any possessive suffix."""

    def __init__(self, words: pa.Array):
        def to_mask(values: pa.Array) -> np.ndarray:
            return values.to_numpy(zero_copy_only=False)

        def count_bytes(values: pa.Array) -> np.ndarray:
            return pc.binary_length(values).to_numpy()

        left_trimmed = pc.utf8_ltrim(words, PUNCTUATION)
        tokens = pc.utf8_rtrim(left_trimmed, PUNCTUATION)
        is_possessive = pc.or_(pc.ends_with(tokens, "'s"), pc.ends_with(tokens, "’s"))
        tokens = pc.replace_with_mask(
            tokens,
            is_possessive,
            pc.utf8_slice_codeunits(tokens.filter(is_possessive), 0, -2),
        )
        self.lead = count_bytes(words) - count_bytes(left_trimmed)
        self.n_bytes = count_bytes(tokens)

        lowercased = pc.utf8_lower(tokens)
        length = pc.utf8_length(tokens).to_numpy()
        lexicon = {
            word: class_id
            for class_id, terms in enumerate(WORD_CLASSES.values(), 1)
            for word in terms.split()
        }
        lexicon_indices = (
            pc.index_in(lowercased, value_set=pa.array(list(lexicon)))
            .fill_null(-1)
            .to_numpy()
        )
        classes = np.array([*lexicon.values(), 0])[lexicon_indices]
        data, offsets = batches.text_bytes(tokens)
        n_digits = np.diff(
            np.searchsorted(np.flatnonzero((data >= 0x30) & (data <= 0x39)), offsets)
        )
        has_uppercase = to_mask(pc.not_equal(lowercased, tokens))
        shape_masks = {
            NUMBER: (n_digits == length) & (length > 0),
            CODE: n_digits > 0,
            INITIAL: has_uppercase & (length == 1),
            CAPITALS: to_mask(pc.utf8_is_upper(tokens)),
            CAPITALISED: has_uppercase,
        }
        shapes = np.select(list(shape_masks.values()), list(shape_masks), PLAIN)
        ending_masks = [
            count_bytes(left_trimmed) == self.n_bytes,
            *(to_mask(pc.ends_with(words, char)) for char in TRAILING_PUNCTUATION),
        ]
        values = (
            shapes,
            classes,
            np.select(ending_masks, range(len(ending_masks)), OTHER_MARK),
            np.minimum(length, N_LENGTH_BUCKETS - 1),
        )
        self.attributes = {
            name: value.astype(np.uint8)
            for name, value in zip(ATTRIBUTE_CARDINALITIES, values)
        }

        street_classes = [
            class_id
            for class_id, name in enumerate(WORD_CLASSES, 1)
            if name.startswith("street")
        ]
        self.is_open = (shapes != PLAIN) | np.isin(classes, street_classes)
        self.spelling, self.likeness = np.zeros((2, len(words)), np.int64)
        self.spelling[self.is_open] = (
            tokens.filter(self.is_open).dictionary_encode().indices
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_normalize(lowercased.filter(self.is_open), "NFKD"), r"[\pM\pP]", ""
        )
        self.likeness[self.is_open] = normalized.dictionary_encode().indices


def _build_edges(
    is_adjacent: np.ndarray,
    is_continuation: np.ndarray,
    doc_ids: np.ndarray,
    spelling_ids: np.ndarray,
    normalized_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build chain and skip edges. Tokens are similar if they differ only in case, accents and internal punctuation."""
    group_keys = doc_ids << 32 | normalized_ids
    order = np.argsort(group_keys, kind="stable")
    group_offsets = batches.run_offsets(group_keys[order])
    rank_in_group = batches.concat_ranges(0, np.diff(group_offsets))
    repeats = np.flatnonzero(rank_in_group > 0)
    later_repeats = np.flatnonzero(rank_in_group > 1)
    skip_src = order[
        np.concatenate([repeats - 1, later_repeats - rank_in_group[later_repeats]])
    ]
    skip_dst = order[np.concatenate([repeats, later_repeats])]
    chain_dst = np.flatnonzero(is_adjacent)
    skip_kinds = np.where(
        spelling_ids[skip_src] == spelling_ids[skip_dst], SAME, SIMILAR
    )
    kinds = np.concatenate(
        [np.where(is_continuation[chain_dst], CHAIN, BROKEN_CHAIN), skip_kinds]
    ).astype(np.uint8)
    kind_order = np.argsort(kinds, kind="stable")
    return (
        np.concatenate([chain_dst - 1, skip_src])[kind_order],
        np.concatenate([chain_dst, skip_dst])[kind_order],
        kinds[kind_order],
    )
