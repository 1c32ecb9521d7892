"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps words to roles. Five small transducers each pass the roles through and may add one weighted tag to the
symbol that ends a clause. They are composed into one transducer that scans a text in a single pass. A clause's weight
is the total strength of its abusive terms times the weights of its tags, so "you idiot", "you are no idiot" and
"he said: you idiot" score differently.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

# Words by their role in a clause, in English, German, French and Spanish.
WORDS_BY_ROLE = {
    "insult": """
        asshole bastard clown creep cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons
        pathetic scum stupid trash useless vermin worthless
        abschaum arschloch dummkopf erbärmlich trottel versager widerlich
        abruti connard crétin imbécile minable ordure
        asqueroso cretino escoria estúpido idiota imbécil
    """,
    "harm": """
        destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        étrangler frapper tuer
        apuñalar golpear matar
    """,
    "intent": "'ll going gonna must shall should will  sollte werde werden  allons vais  vamos voy",
    "target": """
        he her him she them they you your yourself
        dich dir du euch ihr
        te toi tu vous
        eres tú usted
    """,
    "negation": """
        ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht niemals
        aucun jamais pas
        jamás ningún nunca
    """,
    "report": """
        according alleged called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb
        déclaré dit selon
        dijo escribió llamó según
    """,
    "quote": '" “ ” „ « »',
    "pause": ", ; : but aber mais pero",
    "stop": ". ! ?",
}
ROLE_BY_WORD = {
    word: role for role, words in WORDS_BY_ROLE.items() for word in words.split()
} | {"\n": "line"}

# Default weights before fitting. A single insult scores below the threshold unless it has a target.
TAG_WEIGHTS = {
    "insult": 1.0,
    "threat": 1.5,
    "targeted": 3.0,
    "negated": 0.1,
    "reported": 0.2,
}
WORD_STRENGTHS = {
    word: 0.4 for word, role in ROLE_BY_WORD.items() if role in ("insult", "harm")
}

# A term ending in this marker is a stem, which matches any longer word with that prefix.
STEM_MARKER = "-"
STEM_LENGTHS = range(4, 10)
NEGATION_WINDOW = 3

_TOKEN_PATTERN = re.compile(r"""\w+(?:'t\b)?|'ll\b|[.!?,;:\n"“”„«»]""")
_CLAUSE_END_ROLES = ("pause", "stop", "line")
_ABUSIVE_ROLES = ("insult", "harm")
_WORD_CACHE_SIZE = 100_000

# A role, followed by the tags added by earlier transducers.
Symbol = tuple[str, ...]
# Transition table indexed by state (0 is the start): input symbol -> (next state, output symbol, weight).
Transducer = list[dict[Symbol, tuple[int, Symbol, float]]]


def _insult_rule(seen: bool, role: str, _: bool) -> tuple[bool, bool]:
    if role in _CLAUSE_END_ROLES:
        return False, seen
    return seen or role == "insult", False


def _threat_rule(state: str, role: str, _: bool) -> tuple[str, bool]:
    """Tag intent to harm ("will ... hurt") or a command to harm ("hurt them"). "Kill the process" matches neither."""
    if role in _CLAUSE_END_ROLES:
        return "idle", state == "threat"
    if state == "threat" or (state, role) in (("intent", "harm"), ("harm", "target")):
        return "threat", False
    if "intent" in (state, role):
        return "intent", False
    return "harm" if role == "harm" else "idle", False


def _target_rule(seen: bool, role: str, matched: bool) -> tuple[bool, bool]:
    if role in _CLAUSE_END_ROLES:
        return False, matched and seen
    return seen or role == "target", False


def _negation_rule(
    state: tuple[int, bool], role: str, matched: bool
) -> tuple[tuple[int, bool], bool]:
    """Tag a clause as negated if every abusive word falls within the window after a negation."""
    window_remaining, has_unnegated_abuse = state
    if role in _CLAUSE_END_ROLES:
        return (0, False), matched and not has_unnegated_abuse
    if role in _ABUSIVE_ROLES:
        return (window_remaining, has_unnegated_abuse or not window_remaining), False
    return (
        NEGATION_WINDOW if role == "negation" else max(window_remaining - 1, 0),
        has_unnegated_abuse,
    ), False


def _reported_speech_rule(
    state: tuple[bool, bool, bool], role: str, matched: bool
) -> tuple[tuple[bool, bool, bool], bool]:
    """Tag a clause as reported if every abusive word is quoted or follows a reporting verb.

    A quotation extends to its closing mark or the end of the line, and a reporting verb to the end of the sentence.
    """
    in_quote, is_attributed, has_direct_abuse = state
    if role in _CLAUSE_END_ROLES:
        return (
            in_quote and role != "line",
            is_attributed and role == "pause",
            False,
        ), matched and not has_direct_abuse
    has_direct_abuse = has_direct_abuse or (
        role in _ABUSIVE_ROLES and not in_quote and not is_attributed
    )
    return (
        in_quote != (role == "quote"),
        is_attributed or role == "report",
        has_direct_abuse,
    ), False


# One (tag, initial state, rule) entry per transducer. Each rule maps (state, role, whether the clause is already
# tagged) to (next state, whether to add the tag).
_RULE_CASCADE = (
    ("insult", False, _insult_rule),
    ("threat", "idle", _threat_rule),
    ("targeted", False, _target_rule),
    ("negated", (0, False), _negation_rule),
    ("reported", (False, False, False), _reported_speech_rule),
)


def _build_transducer(
    initial_state: Hashable, alphabet: Iterable[Symbol], transition: Callable
) -> Transducer:
    states = [initial_state]
    state_ids = {initial_state: 0}
    transducer = []
    for state in states:
        transducer.append({})
        for symbol in alphabet:
            next_state, output, weight = transition(state, symbol)
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            transducer[-1][symbol] = (state_ids[next_state], output, weight)
    return transducer


def _build_tagger(
    tag: str,
    weight: float,
    initial_state: Hashable,
    rule: Callable,
    alphabet: Iterable[Symbol],
) -> Transducer:
    def transition(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        next_state, should_tag = rule(state, symbol[0], len(symbol) > 1)
        return (
            (next_state, (*symbol, tag), weight)
            if should_tag
            else (next_state, symbol, 1.0)
        )

    return _build_transducer(initial_state, alphabet, transition)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def transition(
        state: tuple[int, int], symbol: Symbol
    ) -> tuple[tuple[int, int], Symbol, float]:
        first_state, intermediate, first_weight = first[state[0]][symbol]
        second_state, output, second_weight = second[state[1]][intermediate]
        return (first_state, second_state), output, first_weight * second_weight

    return _build_transducer((0, 0), first[0], transition)


def build_clause_transducer(tag_weights: Mapping[str, float]) -> Transducer:
    transducer = [
        {(role,): (0, (role,), 1.0) for role in (*WORDS_BY_ROLE, "line", "other")}
    ]
    for tag, initial_state, rule in _RULE_CASCADE:
        output_alphabet = {
            output for arcs in transducer for _, output, _ in arcs.values()
        }
        transducer = compose(
            transducer,
            _build_tagger(tag, tag_weights[tag], initial_state, rule, output_alphabet),
        )
    return transducer


class Clause(NamedTuple):
    words: str
    tags: Symbol
    terms: list[str]
    weight: float


class ClauseMatcher:
    """Finds abusive clauses in text. Terms that have a strength but no role are treated as insults."""

    def __init__(self, strengths: Mapping[str, float], transducer: Transducer) -> None:
        self.strengths = strengths
        self.transducer = transducer
        self.look_up = lru_cache(_WORD_CACHE_SIZE)(self._look_up)
        self.terms = ahocorasick.Automaton()
        for term in strengths:
            self.terms.add_word(term.removesuffix(STEM_MARKER), term)
        self.terms.make_automaton()

    def _look_up(self, word: str) -> tuple[Symbol, list[str]]:
        role = ROLE_BY_WORD.get(word)
        stems = (
            []
            if role
            else [
                word[:length] + STEM_MARKER
                for length in STEM_LENGTHS
                if length < len(word)
            ]
        )
        terms = [term for term in (word, *stems) if term in self.strengths]
        return (role or ("insult" if terms else "other"),), terms

    def clauses(self, text: str) -> Iterator[Clause]:
        text = text.lower().replace("’", "'")
        if not self.strengths or not next(self.terms.iter(text), None):
            return
        tokens = _TOKEN_PATTERN.findall(text + "\n")
        state, clause_start, weight, terms = 0, 0, 1.0, []
        for position, (symbol, matched_terms) in enumerate(map(self.look_up, tokens)):
            state, output, arc_weight = self.transducer[state][symbol]
            weight *= arc_weight
            terms += matched_terms
            if symbol[0] in _CLAUSE_END_ROLES:
                if len(output) > 1:
                    strength = sum(self.strengths[term] for term in terms)
                    yield Clause(
                        " ".join(tokens[clause_start:position]),
                        output[1:],
                        terms,
                        weight * strength,
                    )
                clause_start, weight, terms = position + 1, 1.0, []
