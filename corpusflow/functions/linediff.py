"""Longest-common-subsequence line diff, exact and with bounded memory.

Used inside tasks over Arrow batches of (before, after) text pairs.  Common
first and last lines are matched at once, and lines found on one side only are
set aside as changes.  The rest is compared with one long integer per line whose
bits stand for the lines of the other text; when those integers would take too
much memory, the texts are halved where the halves' common lines add up to most.
"""

from __future__ import annotations

import pyarrow as pa

TABLE_BITS = 1 << 29  # 64 MiB of kept rows per comparison


def _rows(a: list[int], b: list[int], keep: bool) -> list[int]:
    """For each prefix of ``a`` a number whose zero bits mark where its common subsequence with ``b`` grows.

    The zeros among the first j bits count the longest common subsequence with
    ``b[:j]``.  Without ``keep`` only the last row is returned.
    """
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        shared = row & places.get(line, 0)
        row = ((row + shared) | (row - shared)) & full
        if keep:
            rows.append(row)
    return rows if keep else [row]


def _growth(row: int, size: int) -> list[int]:
    """Common-subsequence lengths for every prefix of the other text."""
    lengths, total = [0], 0
    for bit in reversed(f"{row:0{size}b}") if size else "":
        total += bit == "0"
        lengths.append(total)
    return lengths


def common_lines(a: list[int], b: list[int], table_bits: int = TABLE_BITS) -> list[tuple[int, int]]:
    """Index pairs of one longest common subsequence, ascending."""
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > table_bits:
        half = len(a) // 2
        head = _growth(_rows(a[:half], b, keep=False)[0], len(b))
        tail = _growth(_rows(a[half:][::-1], b[::-1], keep=False)[0], len(b))[::-1]
        cut = max(range(len(b) + 1), key=lambda j: head[j] + tail[j])
        return common_lines(a[:half], b[:cut], table_bits) + [
            (i + half, j + cut) for i, j in common_lines(a[half:], b[cut:], table_bits)]
    rows = _rows(a, b, keep=True)
    found, i, j = [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:  # b[j] adds nothing for this prefix of a
            j -= 1
        elif i and not rows[i - 1] >> j & 1:  # nor does a[i]: the shorter prefix already grows here
            i -= 1
        else:
            found.append((i, j))
            i, j = i - 1, j - 1
    return found[::-1]


def line_diff(before: str, after: str) -> tuple[list[str], list[str]]:
    """(added lines, removed lines) in file order."""
    a = before.split("\n")
    b = after.split("\n")
    start = 0
    while start < len(a) and start < len(b) and a[start] == b[start]:
        start += 1
    end_a, end_b = len(a), len(b)
    while end_a > start and end_b > start and a[end_a - 1] == b[end_b - 1]:
        end_a -= 1
        end_b -= 1
    mid_a, mid_b = a[start:end_a], b[start:end_b]
    both = set(mid_a) & set(mid_b)
    codes = {line: code for code, line in enumerate(both)}
    at_a = [i for i, line in enumerate(mid_a) if line in both]
    at_b = [i for i, line in enumerate(mid_b) if line in both]
    pairs = common_lines([codes[mid_a[i]] for i in at_a], [codes[mid_b[i]] for i in at_b])
    kept_a, kept_b = {at_a[i] for i, _ in pairs}, {at_b[j] for _, j in pairs}
    return ([line for j, line in enumerate(mid_b) if j not in kept_b],
            [line for i, line in enumerate(mid_a) if i not in kept_a])


def diff_batch(before: pa.Array, after: pa.Array, preview: int) -> list[pa.Array]:
    added_n, removed_n, added_p, removed_p = [], [], [], []
    for x, y in zip(before.to_pylist(), after.to_pylist()):
        added, removed = line_diff(x or "", y or "")
        added_n.append(len(added))
        removed_n.append(len(removed))
        added_p.append(added[:preview])
        removed_p.append(removed[:preview])
    return [pa.array(added_n, pa.int64()), pa.array(removed_n, pa.int64()),
            pa.array(added_p, pa.list_(pa.string())), pa.array(removed_p, pa.list_(pa.string()))]
