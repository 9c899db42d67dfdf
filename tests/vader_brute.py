"""A direct, loop-based implementation of the lexicon scoring rules, used only
to check the Spark scorer. It follows the published method step by step."""

from __future__ import annotations

import math
import re
import string

from opinio.operators.sentiment import (
    B_DECR, B_INCR, BOOSTERS_DOWN, BOOSTERS_UP, C_INCR, IDIOMS, N_SCALAR, NEGATE,
)

WS = re.compile("[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
BOOST = {**{w: B_INCR for w in BOOSTERS_UP}, **{w: B_DECR for w in BOOSTERS_DOWN}}


def tokens(text):
    out = []
    for t in WS.split(text or ""):
        if not t:
            continue
        s = t.strip(string.punctuation)
        t = t if len(s) <= 2 else s
        if len(t) > 1:
            out.append(t)
    return out


def negated(word):
    w = word.lower()
    return w in NEGATE or "n't" in w


def booster(word, valence, cap_diff):
    w = word.lower()
    if w not in BOOST:
        return 0.0
    s = BOOST[w]
    if valence < 0:
        s = -s
    if word.isupper() and cap_diff:
        s = s + C_INCR if valence > 0 else s - C_INCR
    return s


def score(text, lexicon):
    words = tokens(text)
    n = len(words)
    caps = sum(1 for w in words if w.isupper())
    cap_diff = 0 < n - caps < n
    sentiments = []
    for i, item in enumerate(words):
        low = item.lower()
        if low in BOOST or (low == "kind" and i + 1 < n and words[i + 1].lower() == "of"):
            sentiments.append(0.0)
            continue
        if low not in lexicon:
            sentiments.append(0.0)
            continue
        v = lexicon[low]
        if item.isupper() and cap_diff:
            v = v + C_INCR if v > 0 else v - C_INCR
        for start in range(3):
            j = i - (start + 1)
            if j < 0 or words[j].lower() in lexicon:
                continue
            s = booster(words[j], v, cap_diff)
            s *= (1.0, 0.95, 0.9)[start]
            v += s
            if start == 0:
                if negated(words[i - 1]):
                    v *= N_SCALAR
            elif start == 1:
                if words[i - 2] == "never" and words[i - 1] in ("so", "this"):
                    v *= 1.5
                elif negated(words[i - 2]):
                    v *= N_SCALAR
            else:
                if (words[i - 3] == "never" and words[i - 2] in ("so", "this")) or words[i - 1] in ("so", "this"):
                    v *= 1.25
                elif negated(words[i - 3]):
                    v *= N_SCALAR
                seqs = [f"{words[i-1]} {item}", f"{words[i-2]} {words[i-1]} {item}",
                        f"{words[i-2]} {words[i-1]}", f"{words[i-3]} {words[i-2]} {words[i-1]}",
                        f"{words[i-3]} {words[i-2]}"]
                for q in seqs:
                    if q in IDIOMS:
                        v = IDIOMS[q]
                        break
                if i + 1 < n and f"{item} {words[i+1]}" in IDIOMS:
                    v = IDIOMS[f"{item} {words[i+1]}"]
                if i + 2 < n and f"{item} {words[i+1]} {words[i+2]}" in IDIOMS:
                    v = IDIOMS[f"{item} {words[i+1]} {words[i+2]}"]
                if f"{words[i-3]} {words[i-2]}" in BOOST or f"{words[i-2]} {words[i-1]}" in BOOST:
                    v += B_DECR
        if i > 1 and words[i - 1].lower() not in lexicon and words[i - 1].lower() == "least":
            if words[i - 2].lower() not in ("at", "very"):
                v *= N_SCALAR
        elif i > 0 and words[i - 1].lower() not in lexicon and words[i - 1].lower() == "least":
            v *= N_SCALAR
        sentiments.append(v)
    lows = [w.lower() for w in words]
    if "but" in lows:
        b = lows.index("but")
        sentiments = [s * 0.5 if k < b else s * 1.5 if k > b else s for k, s in enumerate(sentiments)]
    if not sentiments:
        return 0.0
    total = sum(sentiments)
    ep = min((text or "").count("!"), 4) * 0.292
    qm = (text or "").count("?")
    qa = 0.0 if qm <= 1 else (qm * 0.18 if qm <= 3 else 0.96)
    if total > 0:
        total += ep + qa
    elif total < 0:
        total -= ep + qa
    comp = total / math.sqrt(total * total + 15)
    return round(max(-1.0, min(1.0, comp)), 4)
