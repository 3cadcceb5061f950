"""Reference conversation repair using uniform-cost search over edit scripts. Intended for short conversations."""

import hashlib
import heapq
import re
from itertools import pairwise


def find_faults(rows):
    faults = []
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_edit_script(rows):
    """Return the minimum cost, its edit script and the repaired (role, text) pairs.

    Only the cheapest script is expanded for each combination of input position and output role sequence.
    """
    faults = find_faults(rows)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, script, pos, repaired = heapq.heappop(queue)
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired)
        if (pos, role_sequence) in visited or not re.fullmatch(
            "s?(ua)*u?", role_sequence
        ):
            continue
        visited.add((pos, role_sequence))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_sequence):
            return cost, script, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            (_, role, text), penalty = rows[pos], 5 * (faults[pos] == "truncated")
            edits.append((2, "D", 1, []))
            if faults[pos] in (None, "truncated"):
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (1 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, n_consumed, turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + opcode,
                    pos + n_consumed,
                    (*repaired, *turns),
                ),
            )


def build_repair_report(rows):
    """Return the fault counts, repair cost, edit script and digest for (turn, role, text) rows in any order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, script, repaired = find_min_cost_edit_script(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        n_missing,
        *map(find_faults(rows).count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        script,
        digest,
    )
