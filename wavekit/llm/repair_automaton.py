"""The cheapest repair of a conversation, looked up in an automaton of what is left of it.

A conversation's turns are written as one letter each, its signature.  What the
rest of a conversation costs depends on that rest and on the last role before
it.  So equal endings share a node, worked out from the end and once for all
conversations; nodes from which everything goes on alike are one.  A node holds,
for each last role, the next edits, and what the rest costs.

A repaired conversation has an optional system turn, then pairs of user and
assistant turns; or no turns at all.
"""

from __future__ import annotations

from array import array

#: Roles by their initials; any other initial is the last.
ROLES = "sua"
#: What may be wrong with a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; keeping or changing the role of a truncated turn costs ``CUT`` more.
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT = 5

#: The last role so far.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next, if it isn't a system turn at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}


def letter(role: int, fault: int) -> str:
    """A turn's letter in the signature."""
    return chr(65 + 4 * fault + role)


def after(role: int, last: int) -> int | None:
    """The state after keeping a turn with this role, or None where it can't follow."""
    state = (SYSTEM, USER, ASSISTANT, None)[role]
    return state if state == FOLLOWS[last] or (state == SYSTEM and last == START) else None


class Endings:
    """Nodes for the endings of signatures; node 0 is the end itself.

    ``steps[node][last]`` is (edits, their cost, the next last role): edits are
    insertions, then one edit of the turn the node starts with.
    """

    def __init__(self) -> None:
        self.steps, self._costs, self._known, self._nodes = [], [], {}, {}
        self._node({state: (0 if state in (START, ASSISTANT) else None, "", state) for state in range(4)})

    def _node(self, best: dict) -> int:
        """The node with these choices: for each last role, (total cost, edits, next role)."""
        def with_insertion(last, then):
            if then is None or then[0] is None:
                return None
            return then[0] + COST[INSERT], INSERT + then[1], then[2]

        def better(a, b):
            # different edits differ in their first letter, which settles a tie
            return min((x for x in (a, b) if x is not None and x[0] is not None), key=lambda x: x[:2], default=None)

        user, assistant = best[USER], best[ASSISTANT]
        best = dict(best)
        best[USER] = better(user, with_insertion(USER, assistant))
        best[ASSISTANT] = better(assistant, with_insertion(ASSISTANT, user))
        for last in (START, SYSTEM):
            best[last] = better(best[last], with_insertion(last, best[USER]))
        least = min(x[0] for x in best.values())
        # costs count from the cheapest, so that endings which differ in length only can share a node
        node = tuple((x[0] - least, x[1], x[2]) for x in (best[s] for s in range(4)))
        if node not in self._nodes:
            self._nodes[node] = len(self.steps)
            self.steps.append([(edits, then) for _, edits, then in node])
            self._costs.append([cost for cost, _, _ in node])
        return self._nodes[node]

    def before(self, turn: str, ending: int) -> int:
        """The node of an ending with one more turn in front."""
        known = self._known.get((turn, ending))
        if known is None:
            fault, role = divmod(ord(turn) - 65, 4)
            rest, best = self._costs[ending], {}
            for last in range(4):
                options = [(COST[DELETE] + rest[last], DELETE, last)]
                if fault in (SOUND, TRUNCATED):
                    more = CUT if fault == TRUNCATED else 0
                    kept, changed = after(role, last), FOLLOWS[last]
                    if kept is not None:
                        options.append((COST[KEEP] + more + rest[kept], KEEP, kept))
                    options.append((COST[REROLE] + more + rest[changed], REROLE, changed))
                best[last] = min(options)
            known = self._known[turn, ending] = self._node(best)
        return known


class Repairs:
    """The cheapest edits of one signature after the other.

    Signatures sorted by their reversal share the nodes of their common endings.
    Four bytes are kept for each turn of the one before.
    """

    def __init__(self) -> None:
        self._endings, self._nodes, self._turns = Endings(), array("i", [0]), ""

    def of(self, signature: str) -> tuple[int, str]:
        """(cost, audit): the edits' initials in order; of equally cheap ones the first by code point."""
        turns, nodes, endings = signature[::-1], self._nodes, self._endings
        same, most = 0, min(len(turns), len(self._turns))
        while same < most and turns[same] == self._turns[same]:
            same += 1
        del nodes[same + 1 :]
        for turn in turns[same:]:
            nodes.append(endings.before(turn, nodes[-1]))
        self._turns = turns
        last, cost, audit = START, 0, []
        for at in range(len(turns), -1, -1):
            edits, last = endings.steps[nodes[at]][last]
            audit.append(edits)
            cost += sum(map(COST.__getitem__, edits))
            if at and edits[-1] != DELETE and (ord(turns[at - 1]) - 65) // 4 == TRUNCATED:
                cost += CUT
        return cost, "".join(audit)
