"""Labeling functions: cheap, noisy heuristics that vote on whether a text is toxic, or abstain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.terms import find_terms

# A text's votes are packed into an integer bitmask, and the label model processes each distinct
# bitmask once.
MAX_LABELING_FUNCTIONS = 20

# Common abusive English terms, by category.
LEXICONS = {
    "mocks_wits": "idiot* moron* stupid* dumb imbecil* cretin* dimwit* fool fools clown clowns",
    "belittles": "loser losers pathetic worthless useless coward cowards jerk jerks creep freak",
    "dehumanises": "scum scumbag trash garbage vermin filth filthy parasite parasites subhuman",
    "loathes": "disgusting repulsive revolting vile despicable loathsome hideous",
    "swears": "fuck* shit* bitch* asshole* bastard* crap damn dickhead",
}

# Lexicon words that also have a harmless literal meaning.
LITERAL_WORDS = """
    clown clowns jerk jerks creep freak trash garbage vermin parasite parasites useless
""".split()

# English phrases that attack the reader, as case-insensitive RE2 patterns.
PATTERNS = {
    "calls_names": r"\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:idiot|moron|loser|fool|joke)",
    "silences": r"\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you|screw you)\b",
    "threatens": r"\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\byou (?:should|will) die\b",
    "masks_swearing": r"\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[i1]d[i1]0t)",
}

# These functions aggregate matches across all lexicons. Only the last votes "non-toxic", and it
# abstains when a pattern matches.
_AGGREGATE_FUNCTION_NAMES = ["several_terms", "dense_terms", "no_terms"]
_DENSE_STRENGTH = 1.25


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons (space-separated terms) and regex patterns. Each fires on any match."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"At most {MAX_LABELING_FUNCTIONS} voters are supported")

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, *_AGGREGATE_FUNCTION_NAMES]

    @property
    def says_toxic(self) -> np.ndarray:
        """The polarity of each labeling function: true if it votes toxic when it fires."""
        return np.array([name != "no_terms" for name in self.names])

    @property
    def terms(self) -> list[str]:
        return list(dict.fromkeys(" ".join(self.lexicons.values()).split()))

    @property
    def literal_terms(self) -> list[str]:
        """The `LITERAL_WORDS` not confirmed as abusive by a second lexicon, such as a mined one."""
        all_terms = " ".join(self.lexicons.values()).split()
        return [word for word in LITERAL_WORDS if all_terms.count(word) == 1]

    def with_mined(self, terms: Sequence[str]) -> LabelingFunctions:
        """Return a copy with the mined words and stems split round-robin into five new lexicons."""
        stems = [term for term in terms if term.endswith("*")]
        words = [term for term in terms if not term.endswith("*")]
        mined = {f"mined_words_{i + 1}": " ".join(words[i::3]) for i in range(3)}
        mined |= {f"mined_stems_{i + 1}": " ".join(stems[i::2]) for i in range(2)}
        return replace(self, lexicons={**self.lexicons, **mined})

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with bit i set if labeling function i fires."""
        terms = self.terms
        term_matches = find_terms(texts, terms)

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(term_matches.text, values, len(texts))

        votes = []
        for lexicon in self.lexicons.values():
            lexicon_terms = set(lexicon.split())
            in_lexicon = np.array([term in lexicon_terms for term in terms] + [False])
            votes.append(sum_per_text(in_lexicon[term_matches.terms].any(axis=1)) > 0)
        n_matches = sum_per_text(None)
        pattern_matches = self.pattern_matches(texts)
        is_dense = sum_per_text(term_matches.strength) >= _DENSE_STRENGTH
        votes += [
            *pattern_matches,
            n_matches > 1,
            is_dense,
            (n_matches == 0) & ~pattern_matches.any(axis=0),
        ]
        return pa.array(np.column_stack(votes) @ (1 << np.arange(len(votes))))

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack bitmasks from `vote` into a boolean matrix with one column per labeling function."""
        return (votes[:, None] >> np.arange(len(self.names)) & 1).astype(bool)

    def pattern_matches(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean match matrix with one row per pattern and one column per text.

        A combined regex prefilters the texts, so most are scanned only once.
        """
        combined_pattern = "|".join(self.patterns.values())
        candidate_idx = np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern, ignore_case=True)
        )
        candidate_texts = texts.take(candidate_idx)
        matches = np.zeros((len(self.patterns), len(texts)), bool)
        for row, pattern in zip(matches, self.patterns.values()):
            row[candidate_idx] = pc.match_substring_regex(
                candidate_texts, pattern, ignore_case=True
            )
        return matches
