"""Plain versions of the corpus operators, for comparison on small tables."""

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)


def near_copies(rows, size, percent):
    """n-gram count and smallest linked id of each document."""
    sets, parent = {}, {}
    for i, text in rows:
        w = words(text, lower=True)
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def repeated_lines(rows, min_words, percent):
    """(document, line) of every line that is like an earlier one."""
    seen, short, out = [], set(), set()
    for i, text in sorted(r for r in rows if r[1] is not None):
        for n, line in enumerate(text.split("\n")):
            w = set(words(line))
            if len(words(line)) < min_words:
                if line in short:
                    out.add((i, n))
                if w:
                    short.add(line)
                continue
            if any(100 * len(w & s) >= percent * len(w | s) for s in seen):
                out.add((i, n))
            seen.append(w)
    return out


def measures(text):
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    text = text or ""
    w, covered = words(text), set()
    count = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    for i in range(len(w) - 2):
        if count[tuple(w[i:i + 3])] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def personal_data(text):
    return [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text or "") if _valid(k, m[0])]


def stored_pages(rows):
    """Record type and reference of each page, by its payload."""
    largest = defaultdict(lambda: -1)
    for i, html in rows:
        largest[html or ""] = max(largest[html or ""], i)
    return {i: ("revisit", largest[h]) if len((h or "").encode()) >= 1000 and largest[h] != i else ("response", None)
            for i, h in rows}


def url_scores(examples, urls, order, backoff, characters):
    """Score of each URL by models of the ``(url, rejected)`` examples."""
    after, contexts = Counter(), Counter()

    def grams(url):
        padded = "\0" * order + url
        return [[padded[i - k:i + 1] for k in range(order + 1)] for i in range(order, len(padded))]

    for url, rejected in examples:
        for gram in (g for ends in grams(url) for g in ends):
            after[rejected, gram] += 1
            contexts[rejected, len(gram), gram[:-1]] += 1

    def chance(rejected, ends):
        found = 1 / characters
        for g in ends:
            found = (after[rejected, g] + backoff * found) / (contexts[rejected, len(g), g[:-1]] + backoff)
        return found

    return [sum(math.log(chance(True, e) / chance(False, e)) for e in grams(u)) / max(len(u), 1) for u in urls]


def tiling(text, item, min_match):
    """Mark the longest run of words that both have unmarked, the first of equal ones, until none is long enough."""
    a, b = words(text, lower=True), words(item, lower=True)
    free_a, free_b = [True] * len(a), [True] * len(b)
    out = []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and free_a[i + n] and free_b[j + n] and a[i + n] == b[j + n]:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = -best[0], *best[1:]
        if n < min_match:
            return out
        out.append((i, j, n))
        free_a[i:i + n] = free_b[j:j + n] = [False] * n
