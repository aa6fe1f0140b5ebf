"""Linear suffix sorting by grouping: no renaming, no recursion.

First, suffixes are sorted into groups that share their Lyndon prefix.  The
groups are taken in descending order; each suffix of a group points to the
nearest suffix before it in a smaller group, and suffixes pointed to move to
a higher place within their own group, by the number of pointers they got.
Then the order inside the groups is emitted by following these pointers from
each suffix whose place is known.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order; ``text`` ends with its only, smallest 0."""
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        members.setdefault(c, []).append(i)
    group, end_of, start_at = [0] * n, [0] * (n + 1), [0] * (n + 1)
    place, lists = 0, {}
    for c in sorted(members):
        found = members[c]
        for i in found:
            group[i] = place
        lists[place] = found
        end_of[place] = place + len(found)
        start_at[place + len(found)] = place
        place += len(found)
    # A group is known by the place of its first suffix in the final order.
    before = list(range(-1, n - 1))
    top = n
    while top > 0:
        start = start_at[top]
        pointed: dict[int, int] = {}
        for i in sorted(lists.pop(start)):
            if group[i] == start:
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    pointed[j] = pointed.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in pointed.items():
            moved.setdefault((-count, group[j]), []).append(j)
        for _, old in sorted(moved) if len(moved) > 1 else moved:
            found = moved[_, old]
            end = end_of[old]
            new = end - len(found)
            if new != old:
                for j in found:
                    group[j] = new
                lists[new] = found
                end_of[new], start_at[end] = end, new
                end_of[old], start_at[new] = new, old
        top = start
    order, free = [-1] * n, list(range(n))
    order[0], placed = n - 1, [False] * n
    placed[n - 1] = True
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            at = group[j]
            order[free[at]] = j
            free[at] += 1
            placed[j] = True
            j = before[j]
    return order
