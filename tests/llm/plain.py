"""Plain statements of what the operators compute, without Spark."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash


def simhash(text, size=3):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """Smallest id reachable for each id of {id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    firsts = list(by_print)
    for ids in by_print.values():
        for other in ids:
            root[max(find(ids[0]), find(other))] = min(find(ids[0]), find(other))
    for n, a in enumerate(firsts):
        for b in firsts[:n]:
            if (a ^ b).bit_count() <= distance:
                x, y = find(by_print[a][0]), find(by_print[b][0])
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def without_repeats(texts, size=50):
    """{id: (n_words, n_removed, sha256 of the words left)} of {id: text}."""
    found = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(found):
        for at in range(len(found[i]) - size + 1):
            first.setdefault(tuple(found[i][at : at + size]), i)
    result = {}
    for i, w in found.items():
        gone = set()
        for at in range(len(w) - size + 1):
            if first[tuple(w[at : at + size])] < i:
                gone.update(range(at, at + size))
        kept = b" ".join(x for at, x in enumerate(w) if at not in gone)
        result[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return result


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    covered = {at + j for at, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def edits_within(text, item):
    """Fewest edits that turn some part of `text` into `item`."""
    row = [0] * (len(text) + 1)
    for letter in item:
        last, row = row, [row[0] + 1]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[-1] + 1))
    return min(row)


def digest(text):
    """SHA-256 of a text's words joined by single spaces."""
    return hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()


def best_dice(text, template):
    """The greatest Dice coefficient of word pairs, repeats included, between
    any run of words of a text and a template."""
    pairs = lambda found: list(zip(found, found[1:], strict=False))
    own, other = pairs(text.lower().split()), Counter(pairs(template.lower().split()))
    best, size = 0.0, other.total()
    for start in range(len(own) if size else 0):
        run = Counter()
        for end in range(start, len(own)):
            run[own[end]] += 1
            best = max(best, 2 * (run & other).total() / (end - start + 1 + size))
    return best


class TrigramModel:
    """Counts of all parts of trigrams, the start of a text being two blanks."""

    def __init__(self, texts):
        self.counts = sum((self.parts(text) for text in texts), Counter())
        self.letters = {c for text in texts for c in text}
        self.total = sum(map(len, texts))

    @staticmethod
    def parts(text):
        padded, found = ["", "", *text], Counter()
        for a, b, c in zip(padded, padded[1:], padded[2:], strict=False):
            found.update([("abc", a, b, c), ("ab", a, b), ("bc", b, c), ("b", b), ("c", c)])
        return found

    def chance(self, before, c, own, scale):
        """The chance of c after two characters, leaving out the text `own`."""
        a, b = before
        left = self.parts(own) if isinstance(own, str) else own
        n = lambda *part: (self.counts[part] - left[part]) * scale
        chance = 1 / (len(self.letters) + 1)
        chance = (n("c", c) + 5 * chance) / ((self.total - sum(v for k, v in left.items() if k[0] == "c")) * scale + 5)
        chance = (n("bc", b, c) + 5 * chance) / (n("b", b) + 5)
        return (n("abc", a, b, c) + 5 * chance) / (n("ab", a, b) + 5)

    def loss(self, text, own, scale):
        """Mean loss per character."""
        left = self.parts(own)
        seen = Counter(zip(["", "", *text], ["", *text], text, strict=False))
        return -sum(n * math.log(self.chance((a, b), c, left, scale)) for (a, b, c), n in seen.items()) / len(text)
