"""Repeated strings of a fixed length in a set of texts, found with a suffix array.

The array is built by sorting in two stages. Suffixes that are smaller than
their successor are sorted directly; all others are then put in order by one
scan over the buckets of first bytes, since each stands behind its successor.
Neighbours in that order with a long enough common prefix hold the same string.
"""

from __future__ import annotations

import numpy as np


def _next_marked(marks: np.ndarray) -> np.ndarray:
    """For each place, the first marked one from there on; the length if there is none."""
    places = np.where(marks, np.arange(len(marks)), len(marks))
    return np.minimum.accumulate(places[::-1])[::-1]


def sorted_windows(data: bytes, ends: np.ndarray, length: int) -> np.ndarray:
    """Places in ``data`` at which a string of ``length`` bytes begins, in the strings' order.

    ``data`` holds texts one after another, none of them empty, and ``ends`` says
    where each stops; no string goes past the end of its text.
    """
    size, values = len(data), np.frombuffer(data, np.uint8)
    begins = np.concatenate([[0], ends[:-1]])
    final = np.zeros(size, bool)
    final[ends - 1] = True
    rises = np.append(values[:-1] < values[1:], False) & ~final
    changes = np.append(values[:-1] != values[1:], True) | final
    # within a run of one byte value, the end of the run decides
    smaller = rises[_next_marked(changes)]

    # besides the windows, each text needs its suffixes up to the next directly sorted one
    text_end = np.repeat(ends, ends - begins)
    window = np.arange(size) + length <= text_end
    last = (ends - length)[ends - begins >= length]
    needed = window.copy()
    for a, b in zip(last.tolist(), np.minimum(_next_marked(smaller)[last] + 1, text_end[last]).tolist()):
        needed[a:b] = True

    direct = np.flatnonzero(needed & smaller)
    stops = np.minimum(direct + length, text_end[direct])
    keys = [data[a:b] for a, b in zip(direct.tolist(), stops.tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]

    induced = needed & ~smaller
    n_induced = np.bincount(values[induced], minlength=256)
    n_all = n_induced + np.bincount(values[direct], minlength=256)
    heads = np.cumsum(n_all) - n_all
    order = np.zeros(int(n_all.sum()), np.int64)
    in_front = np.bincount(values[direct], minlength=256)
    order[np.arange(len(direct)) + np.repeat(heads + n_induced - (np.cumsum(in_front) - in_front), in_front)] = direct

    # a suffix is placed when the scan meets its successor; the empty suffix comes first of all
    follows = np.zeros(size + 1, bool)
    follows[1:] = induced
    follows[begins] = False
    order, heads, follows = order.tolist(), heads.tolist(), follows.tolist()
    for end in ends[induced[ends - 1]].tolist():
        order[heads[data[end - 1]]] = end - 1
        heads[data[end - 1]] += 1
    for k in range(len(order)):
        place = order[k]
        if follows[place]:
            before = data[place - 1]
            order[heads[before]] = place - 1
            heads[before] += 1
    order = np.array(order, np.int64)
    return order[window[order]]


def window_classes(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """A number for each sorted window, equal for neighbours whose common prefix is a whole window."""
    places = order.tolist()
    new = [data[a:a + length] != data[b:b + length] for a, b in zip(places[:-1], places[1:])]
    return np.cumsum(np.array([False, *new][:len(places)], bool))
