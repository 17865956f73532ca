"""Reference implementation of conversation repair, using a search over edit scripts."""

import hashlib
import heapq
import re
from itertools import pairwise

from tallyhouse.llm.suffix_automaton import EditCosts


def find_violations(turns):
    violations = []
    for i, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in turns[:i]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(turns, violations, costs=EditCosts()):
    """Return (cost, audit, turns) for the cheapest valid edit script, breaking ties by audit."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append((costs.delete, "D", 1, []))
        if pos < len(turns) and violations[pos] in (None, "truncated"):
            penalty = costs.truncated if violations[pos] else 0
            edits.append((penalty, "K", 1, [turns[pos]]))
            for role in ("user", "assistant"):
                edits.append((costs.rerole + penalty, "R", 1, [(role, turns[pos][1])]))
        for op_cost, op, consumed, added in edits:
            heapq.heappush(
                queue, (cost + op_cost, audit + op, pos + consumed, (*repaired, *added))
            )


def reference_report(key, rows, costs=EditCosts()):
    """Build the expected report row for one conversation from its (turn, role, text) rows."""
    filled = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    turns = [row[2:] for row in sorted(filled)]
    turn_numbers = {row[0] for row in rows} - {None}
    violations = find_violations(turns)
    cost, audit, repaired = find_min_cost_repair(turns, violations, costs)
    return (
        key,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
