"""Deep-shallow suffix sorting: multikey quicksort to a shallow depth, then
blind tries for the groups that still agree."""

from __future__ import annotations

from bisect import bisect_left

#: Characters that quicksort looks at before a trie takes over.
SHALLOW = 12


def common_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` characters are certain."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _character(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def deep_shallow_order(texts: list[bytes], known: int = 0) -> list[int]:
    """The indexes of ``texts`` in sorted order.  ``known`` leading characters
    are equal in all of them."""
    order: list[int] = []
    waiting = [(list(range(len(texts))), known)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) <= 1:
            order += group
        elif depth >= known + SHALLOW:
            order += _trie_order(texts, group, depth)
        else:
            pivot = _character(texts[group[len(group) // 2]], depth)
            below, same, above = [], [], []
            for i in group:
                character = _character(texts[i], depth)
                (same if character == pivot else below if character < pivot else above).append(i)
            waiting.append((above, depth))
            if pivot < 0:  # these texts have ended: they are equal, and nothing is below them
                order += same
            else:
                waiting.append((same, depth + 1))
                waiting.append((below, depth))
    return order


class _Branch:
    """A trie node: texts below it agree up to ``depth`` and differ there."""

    __slots__ = ("below", "depth")

    def __init__(self, depth: int, below: dict):
        self.depth, self.below = depth, below


def _trie_order(texts: list[bytes], group: list[int], known: int) -> list[int]:
    """Sorts by a blind trie, which stores branching depths and characters only.

    A text first follows the branching characters to some leaf, whatever lies
    between them.  Comparing it with that leaf's text shows how deep the two agree;
    the text then branches off on the way there, at exactly that depth."""
    root: _Branch | list[int] = [group[0]]
    for i in group[1:]:
        text, node = texts[i], root
        while isinstance(node, _Branch):
            node = node.below.get(_character(text, node.depth)) or next(iter(node.below.values()))
        other = texts[node[0]]
        depth = common_length(text, other, known)
        if depth == len(text) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < depth:
            parent, node = node, node.below[_character(text, node.depth)]
        own = _character(text, depth)
        if isinstance(node, _Branch) and node.depth == depth:
            node.below[own] = [i]
            continue
        branch = _Branch(depth, {_character(other, depth): node, own: [i]})
        if parent is None:
            root = branch
        else:
            parent.below[_character(text, parent.depth)] = branch
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting += [node.below[c] for c in sorted(node.below, reverse=True)]
        else:
            order += node
    return order


def shared_reach(left: list[bytes], right: list[bytes], known: int, length: int) -> list[tuple[int, int]]:
    """How far each of several places in texts lies in a string of ``length``
    that another of the places has too.

    ``left`` holds the text before each place, backwards; ``right`` the text from
    it on, of which ``known`` characters are equal everywhere.  The result has the
    characters to the left and to the right that such strings cover; (0, 0) where
    there are none.

    Places are joined in the order of how much text to the right they share.
    Within a joined set, the longest common text to the left is that of
    neighbours in sorted order, so each place is only compared with those that
    it or they are put next to.
    """
    by_right = deep_shallow_order(right, known)
    by_left = deep_shallow_order(left)
    rank = [0] * len(left)
    for at, i in enumerate(by_left):
        rank[i] = at
    shared = [(common_length(right[a], right[b], known), at) for at, (a, b) in enumerate(zip(by_right, by_right[1:], strict=False))]
    sets = {at: [rank[i]] for at, i in enumerate(by_right)}
    owner = list(range(len(left)))

    def find(at: int) -> int:
        while owner[at] != at:
            owner[at] = owner[owner[at]]
            at = owner[at]
        return at

    reach = [(0, 0)] * len(left)
    for to_right, at in sorted(shared, reverse=True):
        large, small = find(at), find(at + 1)
        if len(sets[large]) < len(sets[small]):
            large, small = small, large
        owner[small] = large
        ranks = sets[large]
        for one in sets.pop(small):
            place = bisect_left(ranks, one)
            for other in ranks[max(0, place - 1) : place + 1]:
                a, b = by_left[one], by_left[other]
                to_left = common_length(left[a], left[b])
                if to_left + to_right >= length:
                    for i in (a, b):
                        reach[i] = max(reach[i][0], to_left), max(reach[i][1], to_right)
            ranks.insert(place, one)
    return reach
