"""A plain-Python statement of the classic (compat) merge, for small inputs."""

import datetime as dt

from plain_timeline import parse


def _nf(v, low):
    # Ascending order with NULLs first.
    return (v is not None, v if v is not None else low)


def compat_merge(history, updates):
    """history: 7-tuples; updates: 5-tuples (Id, first, last, address, movedIn)."""
    u = sorted(set(updates), key=repr)
    stored = sorted(set(history), key=repr)
    touched = {r[0] for r in u if r[0] is not None}
    out = [h for h in history if h[0] not in touched]
    pairs = [
        x for x in u for h in stored
        if x[0] is not None and x[0] == h[0] and x[3] is not None and x[3] == h[3]
        and parse(x[4]) is not None and parse(h[4]) is not None and parse(x[4]) <= parse(h[4])
    ]
    groups = touched | ({None} if any(r[0] is None for r in u) else set())
    for key in groups:
        stored5 = {h[:5] for h in history if h[0] == key} if key is not None else set()
        mine = [p for p in pairs if p[0] == key]
        if mine:
            rows = [(p, 0 if p in stored5 else 1) for p in mine]
        else:
            reported = {r for r in u if r[0] == key}
            rows = [(r, 0 if r in stored5 else 1) for r in stored5 | reported]
        rows.sort(key=lambda t: (
            _nf(parse(t[0][4]), dt.date.min), t[1], _nf(t[0][3], ""), _nf(t[0][1], ""), _nf(t[0][2], ""), _nf(t[0][4], "")
        ))
        for i, (r, _) in enumerate(rows):
            nxt = rows[i + 1][0] if i + 1 < len(rows) else None
            end = nxt[4] if nxt else None
            closed = end is not None and nxt[3] is not None and r[3] is not None and nxt[3] != r[3]
            out.append((*r, end, not closed))
    return out
