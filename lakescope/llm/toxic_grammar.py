"""A pattern grammar for abusive clauses, built as a cascade of five weighted transducers over word classes.

The negation and reported-speech transducers run first and neutralize harmful words in their scope. The target and
threat transducers add weight for abuse directed at a person, and the insult transducer scores the remaining words.
Weights represent evidence: a clause of weight w is abusive with probability 1 - exp(-w).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from lakescope.llm.transducers import Transducer

# Seed words for each class in English, German, French and Spanish. A slight is offensive only when aimed at a person.
SEED_WORDS = {
    "insult": """idiot idiots moron morons imbecile imbeciles scum scumbag loser losers cretin dumbass jackass asshole
        bastard bitch dickhead dimwit halfwit vollidiot arschloch trottel dummkopf abschaum crétin connard connasse
        abruti imbécile salaud idiota imbécil gilipollas cabrón pendejo""",
    "slight": """stupid dumb pathetic worthless disgusting trash garbage clown clowns useless ugly fool freak pig
        vermin filth dumm erbärmlich wertlos widerlich stupide minable ordure estúpido estúpida basura inútil""",
    "violence": """kill murder stab shoot strangle hurt punch torture töten umbringen erschießen tuer égorger frapper
        matar apuñalar golpear""",
    "intent": "i'll we'll i'm we're i we gonna werde werden vais allons voy vamos",
    "target": """you you're youre your yourself yourselves he he's him she she's her they they're them dich dir euch
        tu toi te vous usted eres""",
    "negation": """not never no nobody neither nor isn't aren't wasn't weren't ain't don't doesn't didn't won't
        wouldn't can't cannot nicht kein keine niemals pas jamais nunca""",
    "report": """said says wrote writes called calls shouted yelled claimed reported quoted tweeted alleged testified
        sagte schrieb nannte déclaré écrit dijo escribió llamó""",
    "link": """a an the is are am was were be such so really very just all total complete absolute utter little going
        to will would shall ever bist ist ein eine es est êtes un une una""",
}
INSULT_WEIGHTS = {"insult": 1.5, "slight": 0.5, "mention": 0.1}
TARGETED_WEIGHT = 1.5
ATTACK_WEIGHT = 0.6
THREAT_WEIGHT = 3.0
# Limit on the number of linking words between the parts of a pattern.
SCOPE_LENGTH = 4
STEM_LENGTHS = range(4, 9)

HARMFUL_CLASSES = ("insult", "slight", "violence")
ALPHABET = (*SEED_WORDS, "word", "mention", "comma", "quote", "stop", "line")

WORD_PATTERN = r"[^\W_]+(?:['’][^\W_]+)*"
_TOKEN = re.compile(rf'{WORD_PATTERN}|[.!?;,\n"“”„«»]')
_PUNCTUATION_SYMBOLS = {
    ",": "comma",
    "\n": "line",
    **dict.fromkeys(".!?;", "stop"),
    **dict.fromkeys('"“”„«»', "quote"),
}


@dataclass(frozen=True)
class Lexicon:
    """Maps words to classes by exact match in `words`, falling back to the longest matching prefix in `stems`."""

    words: Mapping[str, str] = field(
        default_factory=lambda: {
            word: word_class
            for word_class, words in SEED_WORDS.items()
            for word in words.split()
        }
    )
    stems: Mapping[str, str] = field(default_factory=dict)

    def classify(self, token: str) -> str:
        word = normalize_text(token)
        stem_classes = (
            self.stems[word[:length]]
            for length in reversed(STEM_LENGTHS)
            if word[:length] in self.stems
        )
        return (
            _PUNCTUATION_SYMBOLS.get(word)
            or self.words.get(word)
            or next(stem_classes, "word")
        )

    def trigger_pattern(self) -> str:
        """Return a prefilter regex that, applied case-insensitively, matches every text containing a harmful word."""
        harmful_terms = [
            *self.stems,
            *(
                word
                for word, word_class in self.words.items()
                if word_class in HARMFUL_CLASSES
            ),
        ]
        return "|".join(re.escape(word).replace("'", "['’]") for word in harmful_terms)


def normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def build_grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    cascade = [
        (_negation_step, 0),
        (_reported_speech_step, (False, False)),
        (_target_step, 0),
        (_threat_step, (0, 0, False)),
        (_insult_step, 0),
    ]
    return reduce(
        Transducer.compose,
        [Transducer.unfold(step, start, ALPHABET) for step, start in cascade],
    )


def find_abusive_clauses(
    text: str, classify: Callable[[str], str], transducer: Transducer
) -> Iterator[dict]:
    """Yield the start, end (in code points, exclusive) and weight of each clause with a nonzero weight."""
    symbols, starts, ends = [], array("i"), array("i")
    for token in _TOKEN.finditer(f"{text}\n"):
        symbols.append(classify(token[0]))
        starts.append(token.start())
        ends.append(token.end())
    if "quote" in symbols:
        _drop_unclosed_quotes(symbols)
    clause_start, clause_weight = 0, 0.0
    for index, (symbol, weight) in enumerate(transducer.run(symbols)):
        clause_weight += weight
        if symbol in ("stop", "line"):
            if clause_weight:
                yield {
                    "start": starts[clause_start],
                    "end": ends[index - 1],
                    "weight": clause_weight,
                }
            clause_start, clause_weight = index + 1, 0.0


def _drop_unclosed_quotes(symbols: list[str]) -> None:
    """Replace unmatched quotes with commas in place, so that the rest of the line is not treated as quoted."""
    open_index = None
    for index, symbol in enumerate(symbols):
        if symbol == "quote":
            open_index = index if open_index is None else None
        elif symbol == "line" and open_index is not None:
            symbols[open_index], open_index = "comma", None


def _advance_scope(
    reach: int, symbol: str, link_symbols: tuple[str, ...] = ("link",)
) -> int:
    return max(reach - 1, 0) if symbol in link_symbols else 0


def _negation_step(reach: int, symbol: str) -> tuple[int, str, float]:
    """Relabel a harmful word in the scope of a negation as a plain word, e.g. 'not an idiot', 'never hurt you'."""
    if symbol == "negation":
        return SCOPE_LENGTH, symbol, 0
    return (
        _advance_scope(reach, symbol),
        "word" if reach and symbol in HARMFUL_CLASSES else symbol,
        0,
    )


def _reported_speech_step(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple[bool, bool], str, float]:
    """Relabel harmful words as mentions when they are quoted or follow a reporting verb in the same clause."""
    is_quoted, is_reported = state
    output = (
        "mention"
        if (is_quoted or is_reported) and symbol in HARMFUL_CLASSES
        else symbol
    )
    is_quoted = symbol != "line" and is_quoted != (symbol == "quote")
    is_reported = (
        symbol == "report"
        or is_reported
        and symbol not in ("stop", "line", "quote", "comma")
    )
    return (is_quoted, is_reported), output, 0


def _target_step(reach: int, symbol: str) -> tuple[int, str, float]:
    """Add weight to an insult or slight in the scope of a target word, e.g. 'you are such a clown'."""
    if symbol == "target":
        return SCOPE_LENGTH + 1, symbol, 0
    return (
        _advance_scope(reach, symbol),
        symbol,
        TARGETED_WEIGHT if reach and symbol in ("insult", "slight") else 0,
    )


def _threat_step(
    state: tuple[int, int, bool], symbol: str
) -> tuple[tuple[int, int, bool], str, float]:
    """Score violence against a person as an attack, or as a threat if the speaker states intent.

    The state holds the remaining intent scope, the weight to emit if a target comes next, and whether the target
    came before the verb, as in 'ich werde dich töten'.
    """
    intent_scope, pending_weight, has_target = state
    if symbol == "intent":
        return (SCOPE_LENGTH + 1, 0, has_target), symbol, 0
    if symbol == "violence":
        if intent_scope and has_target:
            return (0, 0, False), symbol, THREAT_WEIGHT
        return (0, THREAT_WEIGHT if intent_scope else ATTACK_WEIGHT, False), symbol, 0
    if symbol == "target":
        return (intent_scope, 0, not pending_weight), symbol, pending_weight
    return (
        (_advance_scope(intent_scope, symbol), 0, has_target and symbol == "link"),
        symbol,
        0,
    )


def _insult_step(state: int, symbol: str) -> tuple[int, str, float]:
    return state, symbol, INSULT_WEIGHTS.get(symbol, 0)
