"""Dense text features for the toxicity classifier."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.pieces import to_byte_buffer, split_words

# A lexicon term ending in this marker matches a whole word; others are prefixes of longer words.
WORD_END = " "
SHORTEST_TERM, LONGEST_STEM = 3, 9
NEAR_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()
# Digits and symbols substituted for letters in obfuscated words (leetspeak).
LOOKALIKES = dict(zip("013457@$!", "oieastasi", strict=True))

FEATURES = (
    "weighted_lexicon_hits",
    "weighted_lexicon_density",
    "lexicon_density",
    "distinct_lexicon_words",
    "strongest_term",
    "hits_near_second_person",
    "second_person_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "log_words",
)

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = (
    r"^[013457]?\pL+([013457@$!*]{1,2}\pL+)+$|^[013457]\pL{3,}$|^(\pL[.*_-]){3,}\pL$"
)


class TokenizedTexts:
    """Words from a batch of texts: lowercased, stripped of outer punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        words, offsets = split_words(texts)
        self.lengths = np.diff(offsets)
        self.numbers = words.indices.to_numpy()
        self.text_of = np.repeat(np.arange(len(texts)), self.lengths)

        forms = pc.utf8_trim(pc.utf8_lower(words.dictionary), _EDGE_PUNCTUATION)
        self.disguised = ~pc.utf8_is_alpha(forms).to_numpy(zero_copy_only=False)
        non_alpha = forms.filter(self.disguised)
        self.disguised[self.disguised] = pc.match_substring_regex(
            non_alpha, _OBFUSCATION_PATTERN
        )
        deobfuscated = pc.replace_substring_regex(
            forms.filter(self.disguised), "[.*_-]", ""
        )
        for symbol, letter in LOOKALIKES.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        self.forms = pc.replace_with_mask(
            forms, pa.array(self.disguised), deobfuscated
        ).cast(pa.string())

    def per_text(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given word positions per text, or sum their ``weights`` if provided."""
        return np.bincount(self.text_of[positions], weights, len(self.lengths))


def extract_terms(forms: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and their terms for each prefix length, then for whole words."""
    terminated = pc.binary_join_element_wise(forms, WORD_END, "")
    lengths = pc.utf8_length(forms).to_numpy()
    for length in range(SHORTEST_TERM, LONGEST_STEM + 1):
        prefix_indices = np.flatnonzero(lengths > length)
        yield prefix_indices, pc.utf8_slice_codeunits(
            terminated.take(prefix_indices), 0, length
        )
    whole_word_indices = np.flatnonzero(lengths >= SHORTEST_TERM)
    yield whole_word_indices, terminated.take(whole_word_indices)


def _lexicon_weights(forms: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    terms = pa.array(list(lexicon), pa.string())
    term_weights = np.array([*lexicon.values(), 0.0])
    prefixes = (
        pc.utf8_slice_codeunits(words, 0, SHORTEST_TERM) for words in (forms, terms)
    )
    candidates = np.flatnonzero(pc.is_in(*prefixes))
    weights = np.zeros(len(forms))
    for indices, candidate_terms in extract_terms(forms.take(candidates)):
        matched_weights = term_weights[
            pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
        ]
        weights[candidates[indices]] = np.maximum(
            weights[candidates[indices]], matched_weights
        )
    return weights


def _hits_near_pronouns(
    words: TokenizedTexts, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return the lexicon hits within ``NEAR_WORDS`` words of a pronoun in the same text."""
    hit_pos, pronoun_pos = (
        pos + NEAR_WORDS * words.text_of[pos] for pos in (hits, pronouns)
    )
    window_start = np.searchsorted(pronoun_pos, hit_pos - NEAR_WORDS)
    return hits[
        window_start < np.searchsorted(pronoun_pos, hit_pos + NEAR_WORDS, "right")
    ]


def dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Null or empty texts get all zeros."""
    words = TokenizedTexts(texts)
    weights = _lexicon_weights(words.forms, lexicon)[words.numbers]
    is_pronoun = pc.is_in(words.forms, pa.array(SECOND_PERSON)).to_numpy(
        zero_copy_only=False
    )
    hits = np.flatnonzero(weights)
    pronouns = np.flatnonzero(is_pronoun[words.numbers])
    _, first_indices = np.unique(
        words.text_of[hits] << 32 | words.numbers[hits], return_index=True
    )
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, words.text_of[hits], weights[hits])
    weighted_hits = words.per_text(hits, weights[hits])
    n_words = np.maximum(words.lengths, 1)

    data, offsets = to_byte_buffer(texts)
    candidate_pos = np.flatnonzero((data > ord(" ")) & (data - ord("a") >= 26))

    def compute_byte_rate(characters: str) -> np.ndarray:
        match_pos = candidate_pos[
            np.isin(data[candidate_pos], list(characters.encode()))
        ]
        return np.diff(np.searchsorted(match_pos, offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    features = {
        "weighted_lexicon_hits": weighted_hits,
        "weighted_lexicon_density": weighted_hits / n_words,
        "lexicon_density": words.per_text(hits) / n_words,
        "distinct_lexicon_words": words.per_text(hits[first_indices]),
        "strongest_term": max_weights,
        "hits_near_second_person": words.per_text(
            _hits_near_pronouns(words, hits, pronouns)
        ),
        "second_person_density": words.per_text(pronouns) / n_words,
        "capital_rate": compute_byte_rate(string.ascii_uppercase),
        "exclamation_rate": compute_byte_rate("!?"),
        "punctuation_rate": compute_byte_rate(string.punctuation),
        "obfuscation_rate": words.per_text(words.disguised[words.numbers]) / n_words,
        "log_words": np.log1p(words.lengths),
    }
    return np.column_stack([features[name] for name in FEATURES])
