"""Brute-force reference implementations of the library's optimised algorithms."""

from itertools import combinations


def cover(weights, target, max_items):
    candidates = [
        (sum(weights[i] for i in subset), size, subset)
        for size in range(1, max_items + 1)
        for subset in combinations(range(len(weights)), size)
    ]
    return min((c for c in candidates if c[0] >= target), default=(0, 0, ()))[2]


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def near_pairs(texts, edits=0, percent=0):
    pairs = []
    for left, right in combinations(sorted(set(texts)), 2):
        max_edits = edits + percent * max(len(left), len(right)) // 100
        if (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        ):
            pairs.append((left, right, edit_distance(left, right)))
    return pairs
