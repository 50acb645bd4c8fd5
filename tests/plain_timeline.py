"""A plain-Python statement of the timeline merge, for small inputs."""

import datetime as dt
import re

PATTERN = re.compile(r"[0-9]{2}-[0-9]{2}-[0-9]{4}")


def parse(text):
    if text is None or not PATTERN.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        return None


def _nl(v):
    # NULL lowest in "greatest" comparisons.
    return (v is not None, v or "")


def timeline_merge(history, updates):
    """history: 7-tuples; updates: 5-tuples (Id, first, last, address, movedIn)."""
    accepted = [u for u in updates if u[0] is not None and parse(u[4]) is not None]
    touched = {u[0] for u in accepted}
    out = [h for h in history if h[0] not in touched]
    for key in touched:
        rows = [h for h in history if h[0] == key]
        out += [h for h in rows if parse(h[4]) is None]
        cands = [(0, h[:5]) for h in rows if parse(h[4]) is not None] + [(1, u) for u in accepted if u[0] == key]
        best = {}
        for origin, r in cands:
            d = parse(r[4])
            score = (origin, _nl(r[3]), _nl(r[1]), _nl(r[2]))
            if d not in best or score > best[d][0]:
                best[d] = (score, r)
        days = sorted(best)
        survivors = []
        for d in days:
            r = best[d][1]
            if survivors and survivors[-1][3] == r[3]:
                continue
            survivors.append(r)
        for i, r in enumerate(survivors):
            end = survivors[i + 1][4] if i + 1 < len(survivors) else None
            out.append((*r, end, end is None))
    return out
