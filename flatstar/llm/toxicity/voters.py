"""Noisy labeling functions for weak supervision. Each voter matches a text or abstains; none has to be accurate alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatstar.llm.common.words import Words
from flatstar.llm.toxicity.lexicon import Lexicon

# Words matched by the mined lexicon are hashed into this many buckets, each acting as a separate voter.
MINED_VOTERS = 8
MINED_TRUST = 0.5
MAX_VOTERS = 62


@dataclass(frozen=True)
class Voter:
    """A labeling function that matches any of its space-separated `terms` or its RE2 `pattern`.

    A term listed by several voters counts only for the first. `trust` is the prior probability that a matching
    text is toxic and is used to initialise the label model.
    """

    name: str
    trust: float
    terms: str = ""
    pattern: str | None = None


# Common insults and toxic or non-toxic signals. Terms from other languages and communities are mined from labels.
VOTERS = (
    Voter(
        "stupidity",
        0.6,
        "cretin* dimwit* dumb dumbass* fool idiot* imbecile* moron* stupid",
    ),
    Voter(
        "contempt",
        0.6,
        "clown clowns coward jerk loser losers pathetic useless worthless",
    ),
    Voter(
        "disgust",
        0.6,
        "disgusting filth filthy garbage repulsive scum scumbag* trash vermin vile",
    ),
    Voter(
        "profanity",
        0.6,
        "asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty",
    ),
    Voter(
        "french_insults",
        0.6,
        "abruti* connard* connasse* crétin* imbécile* merde ordure salaud* salope*",
    ),
    Voter(
        "german_insults",
        0.6,
        "abschaum arschloch* dummkopf* mistkerl* scheiße trottel* vollidiot* wichser*",
    ),
    Voter(
        "spanish_insults",
        0.6,
        "asqueroso* cabrón escoria estúpid* gilipollas imbécil* mierda pendej*",
    ),
    Voter(
        "name_calling",
        0.5,
        pattern=r"(?i)\byou('re| are) (such an?|nothing but|an? (complete|total|utter))\b",
    ),
    Voter(
        "threat",
        0.7,
        pattern=r"(?i)\b(kill|hurt|strangle|stab) (you|yourself)\b|\bhope you die\b",
    ),
    Voter(
        "dismissal",
        0.5,
        pattern=r"(?i)\b(shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    ),
    Voter(
        "masked_profanity",
        0.5,
        pattern=r"(?i)\b(f[*#]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$]{2}hole)",
    ),
    Voter("shouting", 0.05, pattern=r"[A-Z]{3}[!?.,]* [A-Z]{3,}[!?.,]* [A-Z]{3}"),
    Voter("exclaiming", 0.05, pattern=r"[!?]{3}"),
    Voter(
        "courtesy",
        0.0,
        pattern=r"(?i)\b(thank you|kind regards|yours sincerely|licensed under)\b",
    ),
)


class VoterEnsemble:
    """An ensemble of hand-written voters followed by voters derived from a mined lexicon."""

    def __init__(self, voters: Sequence[Voter], mined: Lexicon):
        self.voters = [
            *voters,
            *(Voter(f"mined_{bucket}", MINED_TRUST) for bucket in range(MINED_VOTERS)),
        ]
        if len(self.voters) > MAX_VOTERS:
            raise ValueError(f"a panel holds at most {MAX_VOTERS} voters")
        self.mined = mined
        term_voter_pairs = [
            (term, voter_idx)
            for voter_idx, voter in enumerate(voters)
            for term in voter.terms.split()
        ]
        self._listed = Lexicon([term for term, _ in term_voter_pairs])
        self._voter_of_term = np.array(
            [*(voter_idx for _, voter_idx in term_voter_pairs), -1]
        )

    def hits(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit counts per text and voter, and the indices in `words` that match either lexicon."""
        listed_voter = self._voter_of_term[self._listed.match(words.vocabulary)]
        mined_voter = np.full(len(words.vocabulary), -1)
        is_mined = self.mined.match(words.vocabulary) < len(self.mined.terms)
        buckets = [
            xxhash.xxh32_intdigest(word) % MINED_VOTERS
            for word in words.vocabulary.filter(is_mined).to_pylist()
        ]
        mined_voter[is_mined] = (
            len(self.voters) - MINED_VOTERS + np.array(buckets, dtype=int)
        )

        hits = np.zeros((len(texts), len(self.voters)), np.int64)
        match_indices = np.flatnonzero((is_mined | (listed_voter >= 0))[words.codes])
        for word_to_voter in (listed_voter, mined_voter):
            voter_indices = word_to_voter[words.codes[match_indices]]
            np.add.at(
                hits,
                (
                    words.owners[match_indices][voter_indices >= 0],
                    voter_indices[voter_indices >= 0],
                ),
                1,
            )
        for voter_idx, voter in enumerate(self.voters):
            if voter.pattern:
                hits[:, voter_idx] += pc.match_substring_regex(
                    texts, voter.pattern
                ).to_numpy(zero_copy_only=False)
        return hits, match_indices
