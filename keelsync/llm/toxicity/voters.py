"""Cheap, noisy labeling functions (LFs) for toxicity. Each votes for a fixed label or abstains."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelsync.llm.toxicity.lexicon import Lexicon, TextTerms

# Each LF is one bit of a vote mask, so this limits the distinct masks the label model is fitted on.
MAX_LABELING_FUNCTIONS = 20

_MINED_LABELING_FUNCTIONS = 8


class LabelingFunction(NamedTuple):
    """Votes on a text that contains one of its `terms` or matches its `pattern` (RE2 syntax)."""

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    says_toxic: bool = True

    def without(self, terms: set[str]) -> Self:
        return self._replace(terms=[term for term in self.terms if term not in terms])


# Common abusive language in English, by category.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "name_calling",
        "idiot idiot* moron moron* imbecil* loser losers clown jerk".split(),
    ),
    LabelingFunction(
        "belittling",
        "stupid dumb pathetic worthless useless ignorant brainless".split(),
    ),
    LabelingFunction(
        "disgust",
        "scum scumba* trash garbage filth vermin disgusting vile repulsive".split(),
    ),
    LabelingFunction(
        "profanity",
        "fuck fuck* shit shitt* bitch bitch* asshol* bastar* dickhea*".split(),
    ),
    LabelingFunction(
        "courtesy", "thank thanks please appreciat* grateful".split(), says_toxic=False
    ),
    LabelingFunction(
        "accusation",
        pattern=r"(?i)\byou(['’]re| are) (such an?|nothing but|a total|a piece)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(shut up|get lost|go to hell|drop dead|i hate you)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(kill|hurt|strangle|destroy) (you|yourself|your family)\b",
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
    LabelingFunction("shouting", pattern=r"([A-Z]{2,}[ ,.!]+){4}"),
    LabelingFunction("outburst", pattern=r"[!?]{3}"),
)


def get_toxic_terms(lfs: Sequence[LabelingFunction]) -> list[str]:
    return sorted({term for lf in lfs if lf.says_toxic for term in lf.terms})


def build_mined_labeling_functions(terms: Sequence[str]) -> list[LabelingFunction]:
    """Split mined terms (strongest first) into one LF per tier, so each gets its own accuracy."""
    tiers = np.array_split(np.array(terms, object), _MINED_LABELING_FUNCTIONS)
    return [
        LabelingFunction(f"mined_{n}", tier.tolist())
        for n, tier in enumerate(tiers, 1)
        if len(tier)
    ]


class LabelingEnsemble:
    """The given LFs, plus a final one that votes clean when a text matches no toxic lexicon."""

    def __init__(self, lfs: Sequence[LabelingFunction]):
        self.names = [*(lf.name for lf in lfs), "no_toxic_term"]
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"a panel has at most {MAX_LABELING_FUNCTIONS} voters, not {len(self.names)}"
            )
        self.says_toxic = np.array([*(lf.says_toxic for lf in lfs), False])
        self._patterns = {1 << n: lf.pattern for n, lf in enumerate(lfs) if lf.pattern}
        mask_by_term: dict[str, int] = {}
        for lf_index, lf in enumerate(lfs):
            mask_by_term |= {
                term: mask_by_term.get(term, 0) | 1 << lf_index for term in lf.terms
            }
        self._lexicon = Lexicon(list(mask_by_term))
        self._term_ballots = np.array(list(mask_by_term.values()), np.int64)

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per LF."""
        return (vote_masks[:, None] >> np.arange(len(self.names))) & 1

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with bit n set if LF n votes."""
        vote_masks = np.zeros(len(texts), np.int64)
        text_indices, term_ids = self._lexicon.find(TextTerms(texts))
        np.bitwise_or.at(vote_masks, text_indices, self._term_ballots[term_ids])
        vote_masks[self.votes(vote_masks) @ self.says_toxic == 0] |= 1 << (
            len(self.names) - 1
        )
        for bit, pattern in self._patterns.items():
            vote_masks[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= bit
        return vote_masks
