"""The cheapest edits that give a conversation its structure.

A conversation is read as one letter per turn: the initial of its role (`s`, `u`, `a`, or `o` for
any other), upper-case if its text is cut off, or `-` for a turn that has to go. The edits are
`K`eep, `R`erole, `D`elete and `I`nsert.
"""

from __future__ import annotations

from functools import lru_cache

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: The role that must follow each last role; "" stands for the start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last one, and links to the sequences 1, 2, 4, ... edits shorter.

    Sequences that begin alike share these links, so one more edit costs little memory, and the
    first difference of two sequences is found in a logarithmic number of steps.
    """

    __slots__ = ("letter", "length", "hash", "shorter")

    def __init__(self, letter: str = "", before: Edits | None = None) -> None:
        self.letter, self.length, self.hash, self.shorter = letter, 0, 0, []
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS
            while before:
                self.shorter.append(before)
                step = len(self.shorter) - 1
                before = before.shorter[step] if step < len(before.shorter) else None

    def equals(self, other: Edits) -> bool:
        """Compare hashes, then the edits themselves up to where both sequences are one."""
        if self.length != other.length or self.hash != other.hash:
            return False
        while self is not other:
            if self.letter != other.letter:
                return False
            self, other = self.shorter[0], other.shorter[0]
        return True

    def start(self, length: int) -> Edits:
        """The sequence of the first `length` edits."""
        while self.length > length:
            self = self.shorter[(self.length - length).bit_length() - 1]
        return self

    def precedes(self, other: Edits) -> bool:
        """Whether the letters come first in ASCII order."""
        length = min(self.length, other.length)
        a, b = self.start(length), other.start(length)
        if a.equals(b):
            return self.length < other.length
        for step in reversed(range(len(a.shorter))):
            if step < len(a.shorter) and not a.shorter[step].equals(b.shorter[step]):
                a, b = a.shorter[step], b.shorter[step]
        return a.letter < b.letter

    def letters(self) -> str:
        found = []
        while self.length:
            found.append(self.letter)
            self = self.shorter[0]
        return "".join(reversed(found))


class AuditSearch:
    """Reads turns and keeps, for each role that could be last, the cheapest edits so far.

    Of equally cheap edits those first in ASCII order stay. That is safe before all turns are
    read: of two such sequences neither can be the beginning of the other, since only inserted
    turns could follow, and these cost something.
    """

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, Edits]] = {"": (0, Edits())}
        self._insert()

    def _offer(self, best: dict[str, tuple[int, Edits]], last: str, cost: int, before: Edits, letter: str) -> None:
        known = best.get(last)
        if known is None or cost <= known[0]:
            edits = Edits(letter, before)
            if known is None or cost < known[0] or edits.precedes(known[1]):
                best[last] = cost, edits

    def _insert(self) -> None:
        for last in ("", "s", "a", "u"):
            if last in self.best:
                cost, edits = self.best[last]
                self._offer(self.best, FOLLOWS[last], cost + INSERT, edits, "I")

    def read(self, turns: str) -> None:
        for turn in turns:
            role, best = turn.lower(), {}
            cut_off = CUT_OFF if turn != role else 0
            for last, (cost, edits) in self.best.items():
                self._offer(best, last, cost + DELETE, edits, "D")
                if role == "-":
                    continue
                if role == FOLLOWS[last] or role == "s" and last == "":
                    self._offer(best, role, cost + cut_off, edits, "K")
                self._offer(best, FOLLOWS[last], cost + REROLE + cut_off, edits, "R")
            self.best = best
            self._insert()
            # From a complete conversation every ending costs at most one deleted turn more.
            most = self.best["a"][0] + DELETE
            self.best = {last: found for last, found in self.best.items() if found[0] <= most}

    def settled(self) -> str:
        """The edits with which all sequences in play begin; they are handed out and forgotten."""
        live = [edits for _, edits in self.best.values()]
        shared = min(live, key=lambda edits: edits.length)
        while not all(edits.start(shared.length) is shared for edits in live):
            shared = shared.shorter[0]
        copies = {shared: Edits()}
        for edits in live:
            branch = []
            while edits not in copies:
                branch.append(edits)
                edits = edits.shorter[0]
            for old in reversed(branch):
                copies[old] = Edits(old.letter, copies[old.shorter[0]])
        self.best = {last: (cost, copies[edits]) for last, (cost, edits) in self.best.items()}
        return shared.letters()

    def end(self) -> str:
        """The rest of the cheapest edits after which the conversation is empty or complete."""
        (cost, edits), (other_cost, other) = self.best.get("", (1 << 62, None)), self.best["a"]
        if edits is None or other_cost < cost or other_cost == cost and other.precedes(edits):
            edits = other
        return edits.letters()


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> str:
    """The edits of a whole conversation; most conversations share their turns' letters."""
    search = AuditSearch()
    search.read(turns)
    return search.end()
