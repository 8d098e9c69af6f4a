"""Labelling functions: cheap, noisy heuristics that each vote on whether a text is toxic or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.terms import find_terms
from footfall.llm.words import split_words

# Abusive words by category and language. A trailing asterisk marks a stem.
ABUSE_LEXICON = {
    "insults": "idiot* moron* stupid imbecil* cretin dumb fool jerk loser* clown pathetic ugly",
    "contempt": "scum scumbag trash garbage filth vermin subhuman worthless disgust* despicable degenerate",
    "profanity": "fuck fucking fucker fucked shit bullshit asshole bitch bastard cunt dickhead crap",
    "violence": "kill murder strangle stab lynch rape exterminate",
    "german": "arschloch dummkopf trottel vollidiot abschaum scheiße wichser schlampe",
    "french": "connard connasse salaud salope abruti crétin merde ordure enculé",
    "spanish": "imbécil estúpido gilipollas pendejo cabrón mierda escoria puta",
}
# Polite words, which are evidence against toxicity.
COURTESY_WORDS = "please thanks thank appreciate kindly regards welcome sorry bitte danke merci gracias"
# Regexes for hostile phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are) (?:such |just )?an? (?:\w+ )?(?:idiot|moron|fool|loser|joke|disgrace)",
    "threat": r"(?i)(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|find|destroy|end) you",
    "dismissal": r"(?i)shut up|go to hell|drop dead|kill yourself|nobody (?:likes|wants) you",
    "masked_profanity": r"(?i)f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole",
    "shouting": r"[A-Z]{3,}[!,]* [A-Z]{3,}[!,]* [A-Z]{3,}!",
}

# The learned lexicon is split across this many labelling functions, so their agreement indicates their accuracy.
_NUM_LEARNED_FUNCTIONS = 4
# Abusive terms are dense if a text has at least two, and at least one per this many words.
_DENSE_WORDS = 150

ABUSIVE_TERMS = [term for words in ABUSE_LEXICON.values() for term in words.split()]


@dataclass(frozen=True)
class LabellingFunctions:
    """The hand-written labelling functions, plus those built from a `learned` lexicon."""

    learned: Sequence[str] = ()

    @property
    def says_toxic(self) -> dict[str, bool]:
        """Map each labelling function's name to its polarity (True if it votes toxic), in `votes` column order."""
        toxic_names = [
            *ABUSE_LEXICON,
            *(f"learned_{i}" for i in range(_NUM_LEARNED_FUNCTIONS)),
            *PATTERNS,
            "dense",
        ]
        return dict.fromkeys(toxic_names, True) | dict.fromkeys(
            ["stray", "inoffensive", "courteous"], False
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of which labelling functions fire, with one row per text."""
        lexicons = [words.split() for words in ABUSE_LEXICON.values()]
        lexicons += [
            list(self.learned[i::_NUM_LEARNED_FUNCTIONS])
            for i in range(_NUM_LEARNED_FUNCTIONS)
        ]
        lexicons.append(COURTESY_WORDS.split())
        words = split_words(texts)
        text_idx, term_idx = find_terms(
            words, [term for lexicon in lexicons for term in lexicon]
        )
        hits = np.zeros((len(lexicons), len(texts)), np.int64)
        np.add.at(
            hits,
            (
                np.repeat(np.arange(len(lexicons)), list(map(len, lexicons)))[term_idx],
                text_idx,
            ),
            1,
        )

        matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in PATTERNS.values()
        ]
        n_abusive = hits[:-1].sum(axis=0)
        dense = (n_abusive >= 2) & (n_abusive * _DENSE_WORDS >= words.lengths)
        inoffensive = (n_abusive == 0) & ~np.any(matches, axis=0)
        return np.column_stack(
            [
                *(hits[:-1] > 0),
                *matches,
                dense,
                (n_abusive > 0) & ~dense,
                inoffensive,
                hits[-1] > 0,
            ]
        )
