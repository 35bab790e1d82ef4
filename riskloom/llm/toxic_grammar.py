"""A grammar for toxic clauses, composed of five small weighted transducers.

Each word in a clause is mapped to a symbol. A path through the grammar marks one word as an insult or a
threat, and the path weight reflects the context: higher if the clause has a target, lower if the word is
negated, quoted or in reported speech. "You are an idiot" has weight 2, "you are not an idiot" 0.2.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import cache, reduce

from riskloom.llm.transducers import Arc, Transducer

SYMBOLS = (
    WORD := "word",
    RUDE := "rude",
    HARM := "harm",
    INTENT := "intent",
    STRESS := "stress",
    TARGET := "target",
    NEGATOR := "negator",
    REPORT := "report",
    QUOTE := "quote",
    PAUSE := "pause",
)
MARKS = (INSULT := "insult", THREAT := "threat")

# English words for each role. Offensive words are not listed here: they come from the model's lexicon.
ENGLISH = {
    HARM: "kill murder shoot stab strangle hurt beat punch smash burn hang rape torture destroy die",
    INTENT: "will i'll we'll you'll shall gonna going wanna want should must deserve deserves hope go",
    STRESS: "so such very really total totally complete completely absolute utter damn fucking",
    TARGET: "you you're your yours yourself yourselves u ur he he's him she she's her they they're them",
    NEGATOR: "not never nobody neither nor hardly cannot can't don't doesn't didn't isn't aren't wasn't "
    "weren't ain't won't wouldn't shouldn't",
    REPORT: "said says told tells wrote writes claimed claims called calls shouted yelled tweeted quoted "
    "reported alleged according",
    PAUSE: ", : but however",
    QUOTE: '" “ ” „ « »',
}

_WORD = r"[^\W\d_]+(?:'[^\W\d_]+)?"
_WORDS = re.compile(_WORD)
_TOKENS = re.compile(rf"{_WORD}|[,:\"“”„«»]")
_QUOTES = re.compile('["“”„«»]')
_CLAUSE_ENDS = re.compile("[.!?;。！？]+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
MAX_TERMS_PER_WORD = _LONGEST_STEM - _SHORTEST_STEM + 2
# Base number of following words in the scope of an intent word or a negation.
_CONTEXT_WINDOW = 3


class ToxicGrammar:
    """Computes context weights for the offensive or violent terms in a text, given the words for each role."""

    def __init__(self, roles: Mapping[str, str] = ENGLISH):
        self._symbols = {
            word: symbol for symbol, words in roles.items() for word in words.split()
        }
        self.harm_words = roles.get(HARM, "").split()
        alphabet = (*SYMBOLS, *MARKS)
        transducers = (
            Transducer.build(SYMBOLS, False, _insult_arcs),
            Transducer.build(alphabet, 0, _threat_arcs),
            Transducer.build(
                alphabet, (False, None), _target_arcs, _target_final_weight
            ),
            Transducer.build(alphabet, 0, _negation_arcs),
            Transducer.build(alphabet, None, _reported_speech_arcs),
        )
        self._machine = reduce(Transducer.then, transducers)

    def match(self, text: str, lexicon: Collection[str]) -> Counter:
        """Return the path weight of each lexicon term found in the text, summed over all clauses."""
        return next(self.match_each([text], lexicon))

    def match_each(
        self, texts: Iterable[str], lexicon: Collection[str]
    ) -> Iterator[Counter]:
        """Yield the ``match`` result for each text. A prefix check filters out most words early."""
        prefixes = {term[:_SHORTEST_STEM] for term in lexicon}
        for text in map(_normalise, texts):
            triggers = {
                word: terms
                for word in _distinct_words(text)
                if word[:_SHORTEST_STEM] in prefixes
                and (
                    terms := [term for term in self._terms_of(word) if term in lexicon]
                )
            }
            yield self._weigh(text, triggers) if triggers else Counter()

    def count_terms(self, texts: Iterable[str]) -> Counter:
        """Return the document frequency of each candidate term: words without a role, and their stems."""
        get_terms = cache(self._terms_of)
        counts = Counter()
        for text in map(_normalise, texts):
            counts.update(
                set().union(
                    *map(get_terms, _distinct_words(text) - self._symbols.keys())
                )
            )
        return counts

    def _terms_of(self, word: str) -> list[str]:
        return [word] if word in self._symbols else [word, *stems(word)]

    def _weigh(self, text: str, triggers: Mapping[str, list[str]]) -> Counter:
        weights = Counter()
        for clause in _iter_matching_clauses(text, triggers.keys()):
            tokens = (
                (self._symbols.get(token, RUDE if token in triggers else WORD), token)
                for token in clause
            )
            for word, weight in self._machine.weigh(tokens, MARKS).items():
                weights.update(dict.fromkeys(triggers.get(word, ()), weight))
        return weights


def stems(word: str) -> list[str]:
    """Return a word's prefix stems, such as ``idio*``. Words shorter than three letters have none.

    Truncation is a language-agnostic alternative to stemming (McNamee et al., 2009). Roots vary in
    length, so every supported length is generated and training selects among them.
    """
    return [
        word[:length] + "*"
        for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
    ]


def _normalise(text: str) -> str:
    return text.lower().replace("’", "'")


def _distinct_words(text: str) -> set[str]:
    return set(_WORDS.findall(" ".join(set(text.split()))))


def _iter_matching_clauses(
    text: str, trigger_words: Collection[str]
) -> Iterator[list[str]]:
    """Yield the tokens of each clause containing a trigger word. Quotations may span clauses within a line."""
    for line in text.splitlines():
        is_quoted = False
        for clause in _CLAUSE_ENDS.split(line):
            tokens = _TOKENS.findall(clause)
            if any(token in trigger_words for token in tokens):
                yield ['"', *tokens] if is_quoted else tokens
            is_quoted ^= len(_QUOTES.findall(clause)) % 2 == 1


def _insult_arcs(is_stressed: bool, symbol: str) -> Iterable[Arc]:
    """Optionally mark an offensive word as an insult, upweighted after an intensifier or offensive word."""
    yield symbol in (STRESS, RUDE), symbol, 1.0
    if symbol == RUDE:
        yield True, INSULT, 1.5 if is_stressed else 1.0


def _threat_arcs(reach: int, symbol: str) -> Iterable[Arc]:
    """Optionally mark a harm word as a threat if it is in the scope of a preceding intent word."""
    yield (
        _CONTEXT_WINDOW + 1 if symbol == INTENT else _advance_window(symbol, reach)
    ), symbol, 1.0
    if symbol == HARM and reach:
        yield 0, THREAT, 1.0


def _target_arcs(state: tuple[bool, str | None], symbol: str) -> Iterable[Arc]:
    """Track whether the clause has a target, and allow at most one mark per path."""
    has_target, mark = state
    if symbol not in MARKS:
        yield (has_target or symbol == TARGET, mark), symbol, 1.0
    elif not mark:
        yield (has_target, symbol), symbol, 1.0


def _target_final_weight(state: tuple[bool, str | None]) -> float:
    """Weight untargeted marks lower: such insults are only rude, and "will kill" usually refers to a process."""
    has_target, mark = state
    if not mark:
        return 0.0
    return 2.0 if has_target else {INSULT: 1.0, THREAT: 0.2}[mark]


def _negation_arcs(reach: int, symbol: str) -> Iterable[Arc]:
    weight = 0.1 if reach and symbol in MARKS else 1.0
    yield (
        _CONTEXT_WINDOW + 2 if symbol == NEGATOR else _advance_window(symbol, reach)
    ), symbol, weight


def _reported_speech_arcs(within: str | None, symbol: str) -> Iterable[Arc]:
    """Downweight marks inside quotes or after a reporting verb, as they are attributed to someone else."""
    weight = 0.2 if within and symbol in MARKS else 1.0
    if symbol == QUOTE:
        within = None if within == QUOTE else QUOTE
    elif symbol == REPORT:
        within = within or REPORT
    yield within, symbol, weight


def _advance_window(symbol: str, reach: int) -> int:
    return 0 if symbol == PAUSE else max(reach - 1, 0)
