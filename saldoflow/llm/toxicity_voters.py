"""Cheap, noisy labeling functions (LFs) for toxicity: English words, regexes and mined lexicons."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from saldoflow.llm.terms import SparseCounts, TokenizedTexts

# (Minimum hits, minimum hits per word) for each LF built from a mined lexicon. None fires on a
# single hit, which would look misleadingly accurate on the examples the lexicon was mined from.
_HIT_THRESHOLDS = {
    "repeated": (2, 0),
    "frequent": (2, 1 / 200),
    "pervasive": (3, 1 / 100),
}
# For each mined lexicon, the cost of a hit in a non-toxic text. A hit in a toxic text gains 1.
_FALSE_POSITIVE_COSTS = {"strict": 3, "careful": 1, "broad": 0.5, "lenient": 0.25}
_HITS_TO_COVER = 2
_MIN_GAIN = 3
_MAX_MINED_TERMS = 200


@dataclass(frozen=True)
class LabelingFunction:
    """Fires when matches of `terms` or the RE2 `pattern` reach `min_hits` and `min_share` per word."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str = ""
    min_hits: int = 1
    min_share: float = 0.0


def _build_lexicon_function(name: str, words: str) -> LabelingFunction:
    stems = [word[:-1] for word in words.split() if word.endswith("*")]
    return LabelingFunction(
        name, (*(word.rstrip("*") + " " for word in words.split()), *stems)
    )


# Common English abusive language. A trailing `*` marks a prefix match. The label model estimates
# the accuracy of each lexicon and pattern.
_ENGLISH_LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass fool fools idiot* imbecil* moron* stupid*",
    "contempt": "clown* creep filth freak garbage jerk loser* parasite scum* trash vermin",
    "degradation": "despicable disgusting hideous pathetic repulsive useless vile worthless",
    "profanity": "asshole* bastard* bitch* bullshit crap dickhead fuck* shit shitty whore*",
}
_ENGLISH_PATTERNS = {
    "name_calling": r"\byou(?: are|['’]re) (?:such an?|nothing|a (?:piece|waste) of)\b",
    "threat": r"\b(?:kill|hurt|beat|stab|shoot|strangle) (?:you|yourself|your family)\b",
    "dismissal": r"\b(?:shut up|drop dead|go to hell|get lost|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*!1]t\b|b[*!1]tch|a[$*]{2}hole)",
}
ENGLISH_LABELING_FUNCTIONS = (
    *(
        _build_lexicon_function(name, words)
        for name, words in _ENGLISH_LEXICONS.items()
    ),
    *(
        LabelingFunction(name, pattern=pattern)
        for name, pattern in _ENGLISH_PATTERNS.items()
    ),
)


class VoteMatrix:
    """LF outputs for a batch of texts: `hits` and `votes`, each of shape (text, LF)."""

    def __init__(
        self,
        tokenized: TokenizedTexts,
        lfs: Sequence[LabelingFunction],
        terms: Sequence[str] = (),
    ) -> None:
        """Apply `lfs`, counting `terms` into `term_counts` in the same pass as the lexicons."""
        vocabulary = list(dict.fromkeys([*terms, *get_lexicon_terms(lfs)]))
        counts = tokenized.count(vocabulary)
        num_texts = len(tokenized.per_text)
        self.hits = np.zeros((num_texts, len(lfs)))
        combined_pattern = "|".join(lf.pattern for lf in lfs if lf.pattern)
        candidate_idx = np.flatnonzero(
            pc.match_substring_regex(tokenized.lowered, combined_pattern)
        )
        for hits, lf in zip(self.hits.T, lfs):
            in_lexicon = np.isin(vocabulary, lf.terms)[counts.columns]
            hits += np.bincount(counts.rows, counts.values * in_lexicon, num_texts)
            if lf.pattern:
                match_counts = pc.count_substring_regex(
                    tokenized.lowered.take(candidate_idx), lf.pattern
                )
                hits[candidate_idx] += match_counts.to_numpy()

        length_thresholds = np.outer(tokenized.per_text, [lf.min_share for lf in lfs])
        self.votes = self.hits >= np.maximum(
            length_thresholds, [lf.min_hits for lf in lfs]
        )
        is_requested = counts.columns < len(terms)
        self.term_counts = SparseCounts(
            counts.rows[is_requested],
            counts.columns[is_requested],
            counts.values[is_requested],
        )


def get_lexicon_terms(lfs: Sequence[LabelingFunction]) -> list[str]:
    """Return the distinct lexicon terms of the given labeling functions."""
    return list(dict.fromkeys(term for lf in lfs for term in lf.terms))


def mine_labeling_functions(
    terms: Sequence[str],
    num_seed_terms: int,
    counts: SparseCounts,
    is_toxic: np.ndarray,
) -> Iterator[LabelingFunction]:
    """Yield labeling functions for several lexicons mined from `terms`, from strict to lenient.

    Each lexicon starts with those of the first `num_seed_terms` terms that have non-negative gain,
    then grows by greedy set cover of the toxic examples. Terms that merely co-occur with abuse add
    no coverage, so they are excluded.
    """
    for name, false_positive_cost in _FALSE_POSITIVE_COSTS.items():
        if lexicon := _select_covering_terms(
            terms, num_seed_terms, counts, is_toxic, false_positive_cost
        ):
            for intensity, (min_hits, min_share) in _HIT_THRESHOLDS.items():
                yield LabelingFunction(
                    f"{name}_{intensity}",
                    lexicon,
                    min_hits=min_hits,
                    min_share=min_share,
                )


def _select_covering_terms(
    terms: Sequence[str],
    num_seed_terms: int,
    counts: SparseCounts,
    is_toxic: np.ndarray,
    false_positive_cost: float,
) -> tuple[str, ...]:
    hits = np.minimum(counts.values, _HITS_TO_COVER)
    costs = false_positive_cost * np.bincount(
        counts.columns, hits * ~is_toxic[counts.rows], len(terms)
    )
    hits_needed = _HITS_TO_COVER * is_toxic.astype(float)
    is_available = np.ones(len(terms), bool)
    selected = []

    def compute_gains() -> np.ndarray:
        coverage = np.bincount(
            counts.columns, np.minimum(hits, hits_needed[counts.rows]), len(terms)
        )
        return np.where(is_available, coverage - costs, -np.inf)

    def select_term(term_idx: int) -> None:
        term = terms[term_idx]
        mask = counts.columns == term_idx
        selected.append(term)
        hits_needed[counts.rows[mask]] = np.maximum(
            hits_needed[counts.rows[mask]] - hits[mask], 0
        )
        # Exclude overlapping terms: a stem and a longer term with that prefix would double-count.
        is_available[
            [other.startswith(term) or term.startswith(other) for other in terms]
        ] = False

    for term_idx in np.flatnonzero(compute_gains()[:num_seed_terms] >= 0):
        select_term(term_idx)
    while (
        len(selected) < num_seed_terms + _MAX_MINED_TERMS
        and compute_gains().max(initial=0) >= _MIN_GAIN
    ):
        select_term(compute_gains().argmax())
    return tuple(selected)
