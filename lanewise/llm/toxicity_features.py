"""Dense features for abusive language detection, computed per distinct word in a batch and aggregated per text."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.batches import dictionary_encode_words

# Common abusive words in English, French, German and Spanish, supplemented by a lexicon learnt from labels.
LEXICONS = {
    "insult": """
        clown coward creep cretin disgusting dumb fool freak garbage idiot idiots ignorant imbecile jerk liar loser
        losers moron morons pathetic scum stupid trash ugly useless vermin worthless
        abruti crétin débile imbécile minable ordure abschaum depp dumm dummkopf trottel versager
        asqueroso basura escoria estúpido idiota imbécil payaso
        """.split(),
    "profanity": """
        asshole bastard bitch bullshit crap damn fuck fucking piss shit
        connard merde putain salaud arschloch scheiße verdammt cabrón joder mierda puta
        """.split(),
    "threat": """
        destroy hate hurt kill murder punch shoot stab strangle
        crève haine tuer hasse töten umbringen matar muérete odio
        """.split(),
}
# Second-person pronouns in the same languages.
SECOND_PERSON = "you your yours yourself you're u ur tu toi vous du dich dir dein deine tú usted vosotros".split()

# Leetspeak digits and symbols, mapped to the letters they replace.
_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^(\pL[._-]){2,}\pL|aaa|eee|iii|ooo|uuu"
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’…"

FEATURES = [
    "log_words",
    *(f"{name}_density" for name in LEXICONS),
    "listed_words",
    "learnt_density",
    "learnt_total",
    "learnt_peak",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
]


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1{2,}", r"\1", re.sub("[._-]", "", word.translate(_LOOKALIKES)))


def normalise_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase words, trim surrounding punctuation and deobfuscate. Also return a mask of the obfuscated words."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        [_deobfuscate(word) for word in trimmed.filter(is_obfuscated).to_pylist()],
        trimmed.type,
    )
    return pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated), is_obfuscated


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _pronoun_proximity(
    abusive_pos: np.ndarray, pronoun_pos: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each abusive word's inverse distance to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronoun_pos):
        return np.zeros(len(abusive_pos))
    next_idx = np.searchsorted(pronoun_pos, abusive_pos)
    neighbours = pronoun_pos.take([next_idx - 1, next_idx], mode="clip")
    return (
        (text_idx[neighbours] == text_idx[abusive_pos])
        / np.abs(neighbours - abusive_pos).clip(min=1)
    ).max(axis=0)


def dense_features(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Compute FEATURES for each text. `folds` selects each text's column of the learnt (term, fold) `weights`."""
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    normalised, is_obfuscated = normalise_words(vocabulary)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    word_counts = np.diff(offsets).clip(min=1)

    def sum_per_text(word_values) -> np.ndarray:
        return np.bincount(text_idx, word_values[word_ids], len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_idx[positions], values)
        return maxima

    def is_in(word_list: list[str]) -> np.ndarray:
        return _to_numpy(pc.is_in(normalised, pa.array(word_list)))

    term_idx = _to_numpy(pc.index_in(normalised, terms).fill_null(-1))[word_ids]
    matched_pos = np.flatnonzero(term_idx >= 0)
    learnt_weights = weights[term_idx[matched_pos], folds[text_idx[matched_pos]]]
    learnt_total = np.bincount(text_idx[matched_pos], learnt_weights, len(texts))

    in_lexicon = [is_in(word_list) for word_list in LEXICONS.values()]
    is_pronoun = is_in(SECOND_PERSON)
    match_counts = [sum_per_text(mask) for mask in in_lexicon]
    abusive_pos = np.union1d(
        np.flatnonzero(np.any(in_lexicon, axis=0)[word_ids]),
        matched_pos[learnt_weights > 0.5],
    )
    word_lengths = _to_numpy(pc.utf8_length(vocabulary))
    char_counts = sum_per_text(word_lengths).clip(min=1)
    columns = [
        np.log1p(np.diff(offsets)),
        *(count / word_counts for count in match_counts),
        np.sum(match_counts, axis=0),
        learnt_total / word_counts,
        learnt_total,
        max_per_text(matched_pos, learnt_weights),
        sum_per_text(is_pronoun) / word_counts,
        max_per_text(
            abusive_pos,
            _pronoun_proximity(
                abusive_pos, np.flatnonzero(is_pronoun[word_ids]), text_idx
            ),
        ),
        sum_per_text(_to_numpy(pc.count_substring_regex(vocabulary, r"\p{Lu}")))
        / char_counts,
        sum_per_text(_to_numpy(pc.utf8_is_upper(vocabulary)) & (word_lengths > 2))
        / word_counts,
        sum_per_text(_to_numpy(pc.count_substring_regex(vocabulary, r"\pP")))
        / char_counts,
        sum_per_text(_to_numpy(pc.count_substring(vocabulary, "!"))) / word_counts,
        sum_per_text(_to_numpy(is_obfuscated)) / word_counts,
    ]
    return np.column_stack(columns)
