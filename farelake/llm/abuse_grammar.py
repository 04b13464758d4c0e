"""A weighted finite-state grammar that scores individual clauses for insults and threats.

A lexicon assigns weighted roles to each word. The roles are the input to five composed transducers:

    reported speech ∘ negation ∘ target ∘ insult ∘ threat

The first two tag the words in their scope, the third tags words that target a person, and the last two find the
highest-weight match. So "you are an idiot" scores higher than "an idiot", and both far higher than
"you are not an idiot" or "she said you are an idiot", while "kill the process" does not match.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.transducers import Arc, Transducer

# Lowercase English lexicon, keyed by role.
WORDS_BY_ROLE = {
    "insult": "asshole assholes bastard bastards bitch bitches cretin cunt dickhead dimwit dumbass fuck halfwit idiot "
    "idiotic idiots imbecile imbeciles jackass moron moronic morons motherfucker scumbag scumbags slut whore",
    "jibe": "clown coward creep disgusting dumb filth filthy fool freak garbage jerk liar loser losers pathetic pig "
    "scum stupid trash ugly useless vermin vile worthless",
    "threat": "beat burn choke destroy hang hurt kill lynch murder punch rape shoot stab strangle torture",
    "intent": "gonna i'll i'm shall should wanna we'll will",
    "target": "ur u y'all you you'll you're your yourself yourselves",
    "person": "he he's her him she she's them they they're",
    "negator": "ain't aren't can't cannot didn't doesn't don't hardly isn't never nobody nor not shouldn't wasn't "
    "weren't won't wouldn't",
    "reporter": "alleged called calling calls claimed claims posted quoted reported said says shouted testified told "
    "tweeted wrote yelled",
}
# "jibe" words also have benign meanings, so they count as lower-weight insults.
JIBE_WEIGHT = 0.5

# Scope length in words for each marker, followed by the weight multipliers for each component of a match.
REPORT_SCOPE = 8
NEGATION_SCOPE = 4
TARGET_SCOPE = 4
REPORTED, NEGATED = 0.15, 0.05
UNAIMED_INSULT = 1.0
INSULT_OF_OTHER = 3.0
INSULT_OF_READER = 5.0
SECOND_INSULT = 2.1
THREAT_TO_OTHER = 1.0
THREAT_TO_READER = 3.0
WITH_INTENT = 3.0

# Maximum number of words on either side of a clause's first insult or threat, unless a delimiter ends it sooner.
MAX_CLAUSE_RADIUS = 30

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"

_LONGEST_SCOPE = max(REPORT_SCOPE, NEGATION_SCOPE, TARGET_SCOPE)
_TERMS_PER_SEARCH = 500
_CLAUSE_ENDS = frozenset(".!?;\n") | {"but", "however"}
_QUOTES = frozenset('"“”„«»')
_TOKEN = re.compile(r"\w+(?:'\w+)?|[.!?;\n\"“”„«»]")
_ROLES = (
    "word",
    "quote",
    "insult",
    "threat",
    "intent",
    "target",
    "person",
    "negator",
    "reporter",
)


class Tag(NamedTuple):
    """A word's role and the context annotations added by the transducers."""

    role: str
    reported: bool = False
    negated: bool = False
    aimed_at: str = ""


class Clause(NamedTuple):
    """A matched clause: its text, pattern, whether it targets a person, weight and token position."""

    words: str
    pattern: str
    is_aimed: bool
    weight: float
    place: int


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, clause delimiters and quotation marks."""
    return _TOKEN.findall(_normalise_text(text))


def lexicon_terms(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word itself and its stems, suffixed with STEM_MARK."""
    return [
        word,
        *(word[:length] + STEM_MARK for length in STEM_LENGTHS if length <= len(word)),
    ]


def reported_speech() -> Transducer:
    """Build a transducer that tags words inside quotation marks or in the scope of a reporting verb."""
    arcs = [
        Arc(
            "quoted", role, Tag(role, reported=True), 0 if role == "quote" else "quoted"
        )
        for role in _ROLES
    ]
    for remaining in range(REPORT_SCOPE + 1):
        entry_states = {"quote": "quoted", "reporter": REPORT_SCOPE}
        arcs += [
            Arc(
                remaining,
                role,
                Tag(role, reported=remaining > 0),
                entry_states.get(role, max(remaining - 1, 0)),
            )
            for role in _ROLES
        ]
    return Transducer(0, arcs)


def negation(tags: Iterable[Tag]) -> Transducer:
    """Build a transducer that tags words in the scope of a preceding negator."""
    return Transducer(
        0,
        [
            Arc(
                remaining,
                tag,
                tag._replace(negated=remaining > 0),
                NEGATION_SCOPE if tag.role == "negator" else max(remaining - 1, 0),
            )
            for tag in tags
            for remaining in range(NEGATION_SCOPE + 1)
        ],
    )


def target(tags: Iterable[Tag]) -> Transducer:
    """Build a transducer that tags words shortly after a second- or third-person pronoun as targeting that person."""
    no_target = ("", 0)
    states = [
        no_target,
        *(
            (role, remaining)
            for role in ("target", "person")
            for remaining in range(1, TARGET_SCOPE + 1)
        ),
    ]

    def next_state(role: str, remaining: int, tag: Tag) -> tuple[str, int]:
        if tag.role in ("target", "person"):
            return tag.role, TARGET_SCOPE
        return (role, remaining - 1) if remaining > 1 else no_target

    arcs = [
        Arc(state, tag, tag._replace(aimed_at=state[0]), next_state(*state, tag))
        for tag in tags
        for state in states
    ]
    return Transducer(no_target, arcs)


def insult(tags: Iterable[Tag]) -> Transducer:
    """Build a transducer that passes tags through or rewrites an insult as a match, weighted by target and scope."""
    weights = {
        "": UNAIMED_INSULT,
        "person": INSULT_OF_OTHER,
        "target": INSULT_OF_READER,
    }
    arcs = []
    for tag in tags:
        arcs.append(Arc(0, tag, tag, 0))
        if tag.role == "insult":
            arcs.append(
                Arc(
                    0,
                    tag,
                    Tag("match", aimed_at=tag.aimed_at),
                    0,
                    weights[tag.aimed_at] * _attenuation_factor(tag),
                )
            )
    return Transducer(0, arcs)


def threat(tags: Iterable[Tag]) -> Transducer:
    """Build a transducer that accepts a clause with a threat, or one or two insults from the previous stage.

    A threat is a violent verb followed by a person, optionally with an intent marker a few words before it.
    """
    final_states = [
        (pattern, is_targeted)
        for pattern in ("insult", "insults", "threat")
        for is_targeted in (False, True)
    ]
    arcs = []
    for tag in tags:
        arcs += [
            Arc(state, tag, tag, state)
            for state in ("open", *final_states)
            if tag.role != "match"
        ]
        arcs += [
            Arc(("intent", remaining), tag, tag, ("intent", remaining - 1))
            for remaining in (1, 2, 3)
        ]
        if tag.role == "match":
            arcs.append(Arc("open", tag, tag, ("insult", bool(tag.aimed_at))))
        elif tag.role == "insult":
            weight = SECOND_INSULT * _attenuation_factor(tag)
            arcs += [
                Arc(("insult", is_targeted), tag, tag, ("insults", is_targeted), weight)
                for is_targeted in (False, True)
            ]
        elif tag.role == "intent":
            arcs.append(Arc("open", tag, tag, ("intent", 3), WITH_INTENT))
        elif tag.role == "threat":
            source_states = ["open", *(("intent", remaining) for remaining in range(4))]
            arcs += [
                Arc(source, tag, tag, "verb", _attenuation_factor(tag))
                for source in source_states
            ]
        elif tag.role == "target":
            arcs.append(Arc("verb", tag, tag, ("threat", True), THREAT_TO_READER))
        elif tag.role == "person":
            arcs.append(Arc("verb", tag, tag, ("threat", True), THREAT_TO_OTHER))
    return Transducer("open", arcs, dict.fromkeys(final_states, 1.0))


class AbuseGrammar:
    """The composed transducers and their lexicon. `insult_weights` adds words or stems with weights up to 1."""

    def __init__(self, insult_weights: Mapping[str, float]):
        self._grammar = reported_speech()
        for stage in (negation, target, insult, threat):
            self._grammar = self._grammar.compose(stage(self._grammar.outputs))
        self._roles = {
            word: role
            for role, words in WORDS_BY_ROLE.items()
            for word in words.split()
        }
        self._insults = insult_weights
        self._terms = [
            *insult_weights,
            *(
                word
                for word, role in self._roles.items()
                if role in ("insult", "jibe", "threat")
            ),
        ]
        self._beginnings = {term[: STEM_LENGTHS[0]] for term in self._terms}

    def may_match(self, texts: Iterable[str]) -> np.ndarray:
        """Return a prefilter mask, False for texts with no insult or violent verb. Much faster than tokenizing."""
        terms = self._terms
        normalised = pa.array(map(_normalise_text, texts), pa.large_string())
        term_chunks = (
            terms[start : start + _TERMS_PER_SEARCH]
            for start in range(0, len(terms), _TERMS_PER_SEARCH)
        )
        patterns = ("|".join(map(_search_pattern, chunk)) for chunk in term_chunks)
        return np.any(
            [pc.match_substring_regex(normalised, pattern) for pattern in patterns],
            axis=0,
        )

    def clauses(self, tokens: Sequence[str]) -> Iterator[Clause]:
        """Yield the matching clauses in a token sequence. A quotation may span clauses, but not lines.

        Clauses in a run-on sentence overlap to preserve scopes across splits. Each match is counted only once.
        """
        start, end, is_quoted = 0, 0, False
        for pos in [
            pos
            for pos, word in enumerate(tokens)
            if word[: STEM_LENGTHS[0]] in self._beginnings
        ]:
            if pos < end or not (
                "insult" in dict(self._readings(tokens[pos]))
                or self._threatens(tokens, pos)
            ):
                continue
            min_start = max(min(end, pos - _LONGEST_SCOPE), pos - MAX_CLAUSE_RADIUS, 0)
            max_end = min(len(tokens), pos + MAX_CLAUSE_RADIUS)
            if self._threatens(tokens, max_end - 1):
                max_end -= 1
            prev_start = start
            start = next(
                (
                    i + 1
                    for i in reversed(range(min_start, pos))
                    if tokens[i] in _CLAUSE_ENDS
                ),
                min_start,
            )
            is_quoted = _update_quote_state(is_quoted, tokens[prev_start:start])
            end = next(
                (i for i in range(pos + 1, max_end) if tokens[i] in _CLAUSE_ENDS),
                max_end,
            )
            context = map(self._as_context, ['"'] * is_quoted + tokens[start:pos])
            if path := self._grammar.best_path(
                [*context, *map(self._readings, tokens[pos:end])]
            ):
                yield Clause(
                    " ".join(tokens[start:end]), *path.state[1], path.weight, pos
                )

    def _threatens(self, tokens: Sequence[str], pos: int) -> bool:
        """Check for a violent verb at `pos` followed by a person. The pair must not be split across clauses."""
        roles = [self._roles.get(word) for word in tokens[pos : pos + 2]]
        return roles in (["threat", "target"], ["threat", "person"])

    def _as_context(self, word: str) -> tuple[tuple[str, float], ...]:
        """Return the weighted role of a context word, which can open a scope but cannot start a match."""
        role, weight = self._readings(word)[0]
        return (("word" if role == "threat" else role, weight),)

    def _readings(self, word: str) -> tuple[tuple[str, float], ...]:
        role = "quote" if word in _QUOTES else self._roles.get(word, "word")
        if word[: STEM_LENGTHS[0]] not in self._beginnings:
            return ((role, 1.0),)
        learned_weights = (self._insults.get(term, 0.0) for term in lexicon_terms(word))
        weight = max(
            {"insult": 1.0, "jibe": JIBE_WEIGHT}.get(role, 0.0), *learned_weights
        )
        base_reading = ("word" if role in ("insult", "jibe") else role, 1.0)
        return (base_reading, ("insult", weight)) if weight else (base_reading,)


def _normalise_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _search_pattern(term: str) -> str:
    """Build a regex for a term. Arrow's word boundaries are ASCII-only, so they are added only beside ASCII letters."""
    prefix, suffix = (
        r"\b" if char.isascii() and char.isalpha() else ""
        for char in (term[0], term[-1])
    )
    return rf"{prefix}\Q{term.removesuffix(STEM_MARK)}\E{suffix}"


def _attenuation_factor(tag: Tag) -> float:
    return (REPORTED if tag.reported else 1.0) * (NEGATED if tag.negated else 1.0)


def _update_quote_state(is_quoted: bool, tokens: Sequence[str]) -> bool:
    for token in tokens:
        is_quoted = token != "\n" and is_quoted != (token in _QUOTES)
    return is_quoted
