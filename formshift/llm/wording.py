"""Abusive wording: word lists that vote, and a scorer that learns from the votes.

The lists hold common insults and curses of several languages. Their votes say
which documents are probably abusive, and a linear scorer on hashed words learns
from that which words such documents use. Only the scorer judges a text. What it
holds against a text is a share of the text, not a count, so length doesn't matter,
and no word rejects a text in which it stands once, since most insults also have a
harmless use.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formshift.llm.words import mix, text_bytes, word_hashes

INSULTS = """
    idiot idiots idiotic moron morons moronic imbecile imbeciles stupid dumb dumbass dimwit halfwit loser
    losers scum scumbag trash filthy vermin worthless pathetic disgusting clown clowns freak freaks
    coward cowards subhuman lowlife degenerate braindead
    idioten idiotin vollidiot trottel dummkopf depp deppen blöd blödmann abschaum widerlich wertlos erbärmlich
    versager dreckig ekelhaft missgeburt schwachkopf lügner feigling nichtsnutz
    idiote idiotes imbécile imbéciles crétin crétins abruti abrutis débile débiles stupide minable raclure
    dégoûtant pathétique bouffon
    idiota idiotas imbécil imbéciles estúpido estúpida estúpidos tonto tonta escoria asqueroso asquerosa patético
    patética payaso cretino cobarde
    stupido stupida scemo cretina schifoso feccia estupido nojento
""".split()
CURSES = """
    fuck fucking fucker fucked motherfucker shit shitty bullshit bitch bitches bastard bastards asshole assholes whore
    slut cunt dickhead prick twat wanker
    scheiße scheiss arschloch arschlöcher hure hurensohn schlampe wichser fotze
    merde connard connards connasse salope salaud pute putain enculé
    mierda puta puto cabrón cabrones gilipollas pendejo joder coño
    merda stronzo troia vaffanculo caralho porra
""".split()
# Listed words that good prose uses for things. However often one is repeated, it
# counts once, and two of them reject no text.
EVERYDAY = """
    trash filthy disgusting vermin clown clowns freak freaks coward cowards dumb stupid pathetic worthless
    widerlich dreckig ekelhaft wertlos erbärmlich blöd stupide minable dégoûtant pathétique bouffon
    tonto tonta asqueroso asquerosa patético patética payaso cobarde stupido stupida estupido bitch bastard
""".split()
# A word counts once for each time in this many words, or in a shorter text, and twice at most.
SPAN = 150
# Name, measure, good up to, bad from, as for the other heuristics. The measure adds
# up how much each different listed word counts.
HEURISTICS = (
    ("insults", "insults", 0.0, 1.6),
    ("curses", "curses", 0.0, 1.6),
    ("abuse", "insults and curses", 0.0, 1.6),
)
SLOTS = 1 << 18
# The log-odds of a text without any telling word, and how much of them one word can take.
CLEAN, MOST, MOST_EVERYDAY = 4.0, 0.65, 0.45
# A word gets no weight unless it explains more of the votes than this. Words on no
# list need more, as many of them stand in a few abusive texts by chance.
PENALTY, PENALTY_UNLISTED = 2e-3, 1e-2


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(word_hashes(*text_bytes(pa.array(words)))[0])


_INSULTS, _CURSES, _EVERYDAY = _hashes(INSULTS), _hashes(CURSES), _hashes(EVERYDAY)
# ASCII characters other than letters and digits end a word.
_PLAIN = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _listed(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _slots(words: np.ndarray) -> np.ndarray:
    return (mix(words) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class Wording:
    """The different words of some texts: the slot of each, how much it counts in its
    text, and where each text's words begin. ``found`` holds the heuristics' measures."""

    slots: np.ndarray
    counts: np.ndarray
    at: np.ndarray
    found: np.ndarray | None = None

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """The log-odds that each text's wording is good."""
        against = np.concatenate(([0.0], np.cumsum(weights[self.slots] * self.counts, dtype=np.float64)))
        return CLEAN * (1 - np.diff(against[self.at]))


def read_wording(data: np.ndarray, starts: np.ndarray) -> Wording:
    """The wording of texts given by their bytes."""
    words, at = word_hashes(_PLAIN[data], starts)
    rows, sizes = len(at) - 1, np.diff(at)
    text = np.repeat(np.arange(rows), sizes)
    cells, first, times = np.unique(text * SLOTS + _slots(words), return_index=True, return_counts=True)
    text, words = cells // SLOTS, words[first]
    repeats = np.where(_listed(words, _EVERYDAY), 1, 2)
    counts = np.minimum(repeats, times * SPAN / np.maximum(sizes[text], SPAN)).astype(np.float32)
    insult, curse = _listed(words, _INSULTS), _listed(words, _CURSES)
    found = np.column_stack([np.bincount(text[m], counts[m], minlength=rows) for m in (insult, curse, insult | curse)])
    return Wording(cells % SLOTS, counts, np.searchsorted(cells, np.arange(rows + 1) * SLOTS), found)


def fit_words(wording: Wording, target: np.ndarray, least: int = 5, rounds: int = 300) -> np.ndarray:
    """The weight of each slot by logistic regression on ``target``, the probability
    that a text is good. Words of fewer than ``least`` texts say nothing and weigh 0.
    Listed words would explain all votes and leave the others nothing to learn, so
    the two kinds are fitted apart."""
    weights = np.zeros(SLOTS, np.float32)
    often, listed = np.bincount(wording.slots, minlength=SLOTS) >= least, np.zeros(SLOTS, bool)
    listed[_slots(np.concatenate((_INSULTS, _CURSES)))] = True
    # A word that stands in more good texts than bad ones tells the language or the topic.
    bad = np.bincount(wording.slots, np.repeat(1 - 2 * target, np.diff(wording.at)), minlength=SLOTS) > 0
    for slots, penalty in ((often & listed, PENALTY), (often & bad & ~listed, PENALTY_UNLISTED)):
        kept = np.flatnonzero(slots)
        weights[kept] = _fit(wording, slots[wording.slots], target, kept, penalty, rounds)
    return weights


def _fit(
    wording: Wording, used: np.ndarray, target: np.ndarray, kept: np.ndarray, penalty: float, rounds: int
) -> np.ndarray:
    rows = len(wording.at) - 1
    text, counts = np.repeat(np.arange(rows), np.diff(wording.at))[used], wording.counts[used]
    slots = np.searchsorted(kept, wording.slots[used])
    most = np.where(np.isin(kept, _slots(_EVERYDAY)), MOST_EVERYDAY, MOST)
    # Each weight has a step of its own (Adagrad), since words differ in frequency.
    w, seen = np.zeros(len(kept)), np.full(len(kept), 1e-8)
    for _ in range(rounds if len(kept) else 0):
        margin = CLEAN * (1 - np.bincount(text, w[slots] * counts, minlength=rows))
        error = target - 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        gradient = CLEAN * np.bincount(slots, error[text] * counts, minlength=len(kept)) / rows + penalty
        seen += gradient**2
        w = np.clip(w - 0.1 * gradient / np.sqrt(seen), 0, most)
    return w
