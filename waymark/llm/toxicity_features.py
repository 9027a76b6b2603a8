"""Extract dense toxicity features from batches of texts. Each distinct word is processed only once per batch."""

import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_LENGTH = 5
CONTEXT_WINDOW_WORDS = 4
# Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're youre u ur ya
    du dich dir dein deine euch euer tu toi vous ton tes votre vos tú tus usted ustedes vosotros eres
""".split()

_LEXICON_FEATURES = (
    "density",
    "sure_density",
    "sure_hits",
    "strongest",
    "second_strongest",
)
FEATURES = (
    *(
        f"{lexicon}_{feature}"
        for lexicon in ("word", "stem")
        for feature in _LEXICON_FEATURES
    ),
    *("second_person_rate", "addressed_density", "addressed_closeness"),
    *("capitals_rate", "exclamation_rate", "punctuation_run_rate"),
    *("obfuscation_rate", "obfuscated_density", "log_words"),
)

_STRIP_CHARS = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»“”„‘’…"
_LEETSPEAK_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")
# Matches leetspeak substitutions, letters separated by punctuation, and repeated letters.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^[013457@$]\pL{3}",
        r"\pL{3}[013457$]$",
        r"^(?:\pL[-._*]){2,}\pL$",
    ]
    + [letter * 3 for letter in string.ascii_lowercase]
)


def _deobfuscate_word(word: str) -> str:
    return re.sub(
        r"(.)\1{2,}",
        r"\1",
        "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE))),
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class TokenizedTexts:
    """A batch of texts split into dictionary-encoded words.

    For each word, ``text`` is the index of its text and ``form`` is its index into the distinct surface ``forms``.
    ``spelled`` holds the normalized spelling of each form.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self.texts = len(texts)
        self.forms = encoded.dictionary
        self.text = np.repeat(
            np.arange(len(texts)), _to_numpy(pc.list_value_length(word_lists))
        )
        self.form = encoded.indices.to_numpy()
        # Drop the empty words produced by leading or trailing whitespace.
        if (empty_idx := self.forms.index("").as_py()) >= 0:
            self.text, self.form = (
                self.text[self.form != empty_idx],
                self.form[self.form != empty_idx],
            )
        stripped = pc.utf8_trim(pc.utf8_lower(self.forms), _STRIP_CHARS)
        self.obfuscated = pc.match_substring_regex(stripped, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate_word, stripped.filter(self.obfuscated).to_pylist()),
            pa.string(),
        )
        self.spelled = pc.utf8_trim(
            pc.replace_with_mask(stripped, self.obfuscated, deobfuscated),
            _STRIP_CHARS + "$@",
        )

    @cached_property
    def entries(self) -> tuple[pa.Array, pa.Array]:
        """The lexicon lookup keys for each form: the normalized word, and a prefix stem shared by its inflections."""
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.spelled, 0, STEM_LENGTH), "-", ""
        )
        return self.spelled, pc.if_else(
            pc.greater_equal(pc.utf8_length(self.spelled), STEM_LENGTH), stems, None
        )

    def texts_with_entry(
        self, group_ids: np.ndarray, num_groups: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the observed entries and their document frequency per group. ``group_ids`` has one id per text."""
        dictionaries, doc_frequencies = [], []
        for entries in self.entries:
            encoded = entries.fill_null("").dictionary_encode()
            pair_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[self.form] * self.texts
                + self.text
            )
            entry, text = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], self.texts
            )
            counts = np.bincount(
                entry * num_groups + group_ids[text],
                minlength=len(encoded.dictionary) * num_groups,
            )
            dictionaries.append(encoded.dictionary)
            doc_frequencies.append(counts.reshape(-1, num_groups))
        return pa.concat_arrays(dictionaries), np.vstack(doc_frequencies)

    def features(self, lexicon: pa.Array, strengths: np.ndarray) -> np.ndarray:
        """Return one row of ``FEATURES`` per text. ``strengths`` holds each entry's toxicity weight, from 0 to 1."""
        word_counts = np.maximum(np.bincount(self.text, minlength=self.texts), 1)
        word_strengths, stem_strengths = (
            np.append(strengths, 0.0)[
                pc.index_in(entries, lexicon).fill_null(-1).to_numpy()
            ]
            for entries in self.entries
        )
        form_strengths = np.maximum(word_strengths, stem_strengths)
        is_obfuscated = _to_numpy(self.obfuscated)
        is_second_person = _to_numpy(pc.is_in(self.spelled, pa.array(SECOND_PERSON)))
        is_uppercase = pc.and_(
            pc.utf8_is_upper(self.forms), pc.greater(pc.utf8_length(self.spelled), 1)
        )

        def compute_rate(form_values: np.ndarray) -> np.ndarray:
            positions, values = self._uses(form_values)
            return self._total(positions, values) / word_counts

        positions, proximity = self._addressed(form_strengths, is_second_person)
        return np.column_stack(
            [
                *self._lexicon_features(word_strengths, word_counts),
                *self._lexicon_features(stem_strengths, word_counts),
                compute_rate(is_second_person),
                self._total(positions, proximity) / word_counts,
                self._largest(positions, proximity)[0],
                compute_rate(_to_numpy(is_uppercase)),
                compute_rate(_to_numpy(pc.count_substring(self.forms, "!"))),
                compute_rate(
                    _to_numpy(pc.match_substring_regex(self.forms, "[!?*#@$%]{2}"))
                ),
                compute_rate(is_obfuscated),
                compute_rate(is_obfuscated * form_strengths),
                np.log(word_counts),
            ]
        )

    def _lexicon_features(
        self, form_strengths: np.ndarray, word_counts: np.ndarray
    ) -> list[np.ndarray]:
        pos, values = self._uses(form_strengths)
        strong_hits = self._total(pos, values**4)
        return [
            self._total(pos, values) / word_counts,
            strong_hits / word_counts,
            strong_hits,
            *self._largest(pos, values),
        ]

    def _addressed(
        self, form_strengths: np.ndarray, is_second_person: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and proximity score of each lexicon hit.

        The score is the hit's strength divided by its distance to the nearest second-person pronoun in the same text,
        or 0 if there is none within the context window.
        """
        pos, values = self._uses(form_strengths)
        proximity = np.zeros(len(pos))
        for step in (
            *range(-CONTEXT_WINDOW_WORDS, 0),
            *range(1, CONTEXT_WINDOW_WORDS + 1),
        ):
            other = np.clip(pos + step, 0, len(self.form) - 1)
            is_match = (
                (other == pos + step)
                & (self.text[other] == self.text[pos])
                & is_second_person[self.form[other]]
            )
            proximity = np.maximum(proximity, is_match * values / abs(step))
        return pos, proximity

    def _uses(self, form_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the words whose form has a nonzero value."""
        positions = np.flatnonzero((form_values != 0)[self.form])
        return positions, form_values[self.form[positions]]

    def _total(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text[positions], values, self.texts)

    def _largest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the two largest values per text, padded with 0."""
        order = np.lexsort([-values, self.text[positions]])
        text_idx = self.text[positions][order]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_two = np.zeros((2, self.texts))
        top_two[rank[rank < 2], text_idx[rank < 2]] = values[order][rank < 2]
        return top_two
