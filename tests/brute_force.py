"""Brute-force reference implementations for validating the distributed algorithms."""


def connected_component_labels(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def greedy_fix_plan(blockers_by_document, max_steps):
    """Greedily select the fixes that unblock the most documents, evaluating every open blocker at each step."""
    blocker_sets = list(blockers_by_document.values())
    open_blockers = set().union(*blocker_sets)
    plan = []
    while open_blockers and len(plan) < max_steps:
        gains = {
            blocker: sum(
                doc_blockers & open_blockers == {blocker}
                for doc_blockers in blocker_sets
            )
            for blocker in open_blockers
        }
        ranking = [
            (
                -gain,
                -sum(blocker in doc_blockers for doc_blockers in blocker_sets),
                blocker,
            )
            for blocker, gain in gains.items()
        ]
        best_blocker = min(ranking)[-1]
        open_blockers.remove(best_blocker)
        plan.append(
            (
                len(plan) + 1,
                *best_blocker,
                gains[best_blocker],
                sum(
                    bool(doc_blockers & open_blockers) for doc_blockers in blocker_sets
                ),
            )
        )
    return plan
