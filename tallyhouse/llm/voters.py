"""Weak supervision for toxicity. Each voter is a cheap, noisy labelling function that either fires or abstains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.terms import Vocabulary


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires if any of its ``terms`` (see that module) or its RE2 ``pattern`` matches."""

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str | None = None
    toxic: bool = True


def make_lexicon_voter(name: str, terms: str, toxic: bool = True) -> Voter:
    return Voter(name, frozenset(terms.split()), toxic=toxic)


# Common abusive language in English, French, German and Spanish, plus two non-toxic signals.
VOTERS = (
    make_lexicon_voter(
        "stupidity",
        "idiot* moron* stupid* imbecil* cretin* dumb dumbass dimwit* halfwit*",
    ),
    make_lexicon_voter(
        "contempt", "pathetic worthless disgusting despicable repulsive"
    ),
    make_lexicon_voter(
        "name_calling",
        "loser losers scum scumbag* trash clown clowns jerk jerks vermin",
    ),
    make_lexicon_voter(
        "profanity", "fuck* shit shitty bullshit bitch* bastard* asshole* wanker*"
    ),
    make_lexicon_voter(
        "french_abuse",
        "abruti* connard* connasse crétin* débile imbécile ordure salaud* salope*",
    ),
    make_lexicon_voter(
        "german_abuse",
        "abschaum arschloch dummkopf mistkerl trottel* versager vollidiot",
    ),
    make_lexicon_voter(
        "spanish_abuse", "cabrón escoria estúpid* gilipollas imbécil pendej*"
    ),
    Voter(
        "personal_attack",
        pattern=r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|loser)",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt|strangle) you|kill yourself|go die|hope you die)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you|i hate you)\b",
    ),
    Voter(
        "masked_abuse",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1][o0]t|id[i1]0t|m0r[o0]n)\b",
    ),
    Voter("shouting", pattern=r"(?:[A-Z]{3,}!+\s+){3}"),
    make_lexicon_voter(
        "courtesy",
        "thanks thank please grateful merci danke bitte gracias",
        toxic=False,
    ),
    Voter("citation", pattern=r"(?i)\bet al\.|\bdoi:|\bisbn\b", toxic=False),
)


def cast_votes(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask in which bit ``i`` is set if voter ``i`` fires on the full text."""
    vocabulary = Vocabulary(term for voter in voters for term in voter.terms)

    def get_lexicon_votes(data: bytes) -> int:
        hits = vocabulary.found_in(data)
        return (
            sum(
                1 << bit
                for bit, voter in enumerate(voters)
                if not hits.isdisjoint(voter.terms)
            )
            if hits
            else 0
        )

    def vote(texts: pa.Array) -> pa.Array:
        votes = np.fromiter(
            (get_lexicon_votes(text.as_buffer().to_pybytes()) for text in texts),
            np.int64,
            len(texts),
        )
        for bit, voter in enumerate(voters):
            if voter.pattern:
                votes |= (
                    pc.match_substring_regex(texts, voter.pattern)
                    .cast(pa.int64())
                    .to_numpy()
                    << bit
                )
        return pa.array(votes)

    return F.arrow_udf(vote, "bigint")(F.make_valid_utf8(text))
