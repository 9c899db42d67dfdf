"""Lexicon sentiment scoring of review texts as a Spark job.

Two scorers share one tokenizer:

* `score_lexicon_sum` sums the lexicon valences of the tokens and normalises
  the sum to [-1, 1] without context rules.
* `score_polarity` applies the context rules of VADER (Hutto and Gilbert,
  ICWSM 2014): capitalisation emphasis, boosters and dampeners over the three
  preceding tokens, negation, "never so/this", "least", a few idioms, the
  contrastive "but" and '!'/'?' emphasis, then the same normalisation.

Tokens are exploded with their neighbours into rows, looked up with
broadcast hash joins against the lexicon table (whose size is checked), and
summed per document. Every token keeps its own position. The per-document
partial sums are combined map-side, so only one row per document and task
crosses the shuffle before the scores are joined back to the input rows.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.text import WHITESPACE_CLASS
from opinio.operators.joins import bounded_broadcast, is_small

# Normalisation constant of the compound score: s / sqrt(s^2 + alpha).
ALPHA = 15.0
# Scalar increment of a booster word, of an ALL-CAPS word and the negation factor.
B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74
# Emphasis per '!' (at most four), per '?' (two or three) and the cap for more.
EXCLAIM_STEP = 0.292
EXCLAIM_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96

# Negation words of the method.
NEGATE = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing",
    "nowhere", "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't", "without",
    "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
]

# Booster words that raise intensity (+B_INCR) ...
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably",
    "decidedly", "deeply", "effing", "enormously", "entirely", "especially",
    "exceptionally", "extremely", "fabulously", "flipping", "flippin",
    "fricking", "frickin", "frigging", "friggin", "fully", "fucking",
    "greatly", "hella", "highly", "hugely", "incredibly", "intensely",
    "majorly", "more", "most", "particularly", "purely", "quite", "really",
    "remarkably", "so", "substantially", "thoroughly", "totally",
    "tremendously", "uber", "unbelievably", "unusually", "utterly", "very",
]
# ... and dampeners that lower it (B_DECR); two-word entries match bigrams.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof",
    "kind-of", "less", "little", "marginally", "occasionally", "partly",
    "scarcely", "slightly", "somewhat", "sort of", "sorta", "sortof", "sort-of",
]

# Idioms whose valence replaces the word's own (matched case-sensitively).
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}

# Largest lexicon that is broadcast to the scoring tasks.
MAX_LEXICON_ROWS = 200_000


def tokenize_for_lexicon(text: Column) -> Column:
    """Split on white space; strip leading/trailing ASCII punctuation unless the
    stripped token would have two characters or fewer (so ':)' and 'ok.' stay);
    drop one-character tokens. Null text gives an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), f"{WHITESPACE_CLASS}+")
    parts = F.filter(parts, lambda t: t != "")
    marks = F.lit(string.punctuation)
    stripped = F.transform(parts, lambda t: F.when(F.length(F.btrim(t, marks)) <= 2, t).otherwise(F.btrim(t, marks)))
    return F.filter(stripped, lambda t: F.length(t) > 1)


def _is_upper(c: Column) -> Column:
    """Python's str.isupper(): some cased character and none in lower case."""
    return (F.upper(c) == c) & (F.lower(c) != c)


def _count_char(text: Column, ch: str) -> Column:
    t = F.coalesce(text, F.lit(""))
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def _lexicon_side(lexicon: DataFrame, key: str, value: str) -> DataFrame:
    return lexicon.select(F.col("token").alias(key), F.col("valence").cast("double").alias(value))


def _explode_tokens(docs: DataFrame, keys: list[str], text_col: str, with_context: bool) -> DataFrame:
    toks = docs.select(*keys, tokenize_for_lexicon(F.col(text_col)).alias("_toks"))
    if not with_context:
        return toks.select(*keys, F.posexplode_outer("_toks").alias("_pos", "_w"))
    doc = toks.select(
        *keys,
        "_toks",
        # Asked only where a token is in capitals, so one that is not makes the difference.
        F.exists("_toks", lambda t: ~_is_upper(t)).alias("_cap_diff"),
        (F.array_position(F.transform("_toks", F.lower), "but") - 1).alias("_but"),
    )
    # The outer explode keeps Catalyst from inferring a size(_toks) > 0 filter
    # and pushing it below this projection, which would inline the tokenizer.
    # A document without tokens yields one row whose token is null.
    return doc.select(*keys, "_toks", "_cap_diff", "_but", F.posexplode_outer("_toks").alias("_pos", "_w"))


# The tokens that the context rules look at, by their distance.
_CONTEXT = {"p1": -1, "p2": -2, "p3": -3, "n1": 1, "n2": 2}
_NEIGHBOURS = ("w", "p1", "p2", "p3")


def _in_words(column: str, words: list[str]) -> Column:
    """`column IN (words...)` parsed on the JVM side in one call."""
    quoted = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in words)
    return F.expr(f"`{column}` IN ({quoted})")


def _with_token_flags(tokens: DataFrame) -> DataFrame:
    """Lower case, ALL-CAPS flag, booster increment and negation flag of the
    token and each of its three predecessors, computed once per row."""
    flags = []
    for name in _NEIGHBOURS:
        x, lx = F.col(f"_{name}"), F.col(f"_l{name}")
        flags += [
            _is_upper(x).alias(f"_u{name}"),
            F.when(_in_words(f"_l{name}", BOOSTERS_UP), F.lit(B_INCR))
            .when(_in_words(f"_l{name}", BOOSTERS_DOWN), F.lit(B_DECR)).alias(f"_b{name}"),
            (x.isNotNull() & (_in_words(f"_l{name}", NEGATE) | lx.contains("n't"))).alias(f"_n{name}"),
        ]
    return tokens.select("*", *flags)


def _idiom_map() -> Column:
    return F.create_map(*[x for k, v in IDIOMS.items() for x in (F.lit(k), F.lit(v))])


_BIGRAM_BOOSTERS = [b for b in BOOSTERS_UP + BOOSTERS_DOWN if " " in b]


def _has_phrase() -> Column:
    """Whether the token and its neighbours may hold an idiom or a booster of two words, which few do."""
    around = F.concat_ws(" ", *[F.col(f"_{f}") for f in ("p3", "p2", "p1", "w", "n1", "n2")])
    return reduce(or_, [around.contains(phrase) for phrase in [*IDIOMS, *_BIGRAM_BOOSTERS]])


def _idiom(v: Column) -> Column:
    w, p1, p2, p3, n1, n2 = (F.col(f"_{f}") for f in ("w", "p1", "p2", "p3", "n1", "n2"))

    idioms = _idiom_map()

    def lookup(*words):
        return F.try_element_at(idioms, F.concat_ws(" ", *words))

    out = F.coalesce(
        lookup(p1, w), lookup(p2, p1, w), lookup(p2, p1), lookup(p3, p2, p1), lookup(p3, p2), v
    )
    out = F.coalesce(F.when(n1.isNotNull(), lookup(w, n1)), out)
    out = F.coalesce(F.when(n2.isNotNull(), lookup(w, n1, n2)), out)
    damp = F.concat_ws(" ", p3, p2).isin(_BIGRAM_BOOSTERS) | F.concat_ws(" ", p2, p1).isin(
        _BIGRAM_BOOSTERS
    )
    return F.when(damp, out + B_DECR).otherwise(out)


def _context_valence(tokens: DataFrame) -> DataFrame:
    """Adjusted valence of each token from its lexicon valence and neighbours.

    The three preceding neighbours are applied nearest first as a fold
    (`aggregate`), so each step sees the valence the previous one produced
    and the expression stays linear in size.
    """
    t = _with_token_flags(tokens).withColumn("_phrase", _has_phrase())
    p1, p2, p3 = F.col("_p1"), F.col("_p2"), F.col("_p3")
    cap_diff = F.col("_cap_diff")
    v0 = F.col("_v0")
    capped = F.when(F.col("_uw") & cap_diff, F.when(v0 > 0, v0 + C_INCR).otherwise(v0 - C_INCR)).otherwise(v0)
    so_this = ["so", "this"]
    steps = F.array(*[
        F.struct(
            F.lit(i).alias("k"),
            (F.col(f"_{k}").isNotNull() & F.col(f"_v{i}").isNull()).alias("applies"),
            F.col(f"_b{k}").alias("boost"),
            F.col(f"_u{k}").alias("upper"),
            F.lit(scale).alias("scale"),
        )
        for i, k, scale in ((1, "p1", 1.0), (2, "p2", 0.95), (3, "p3", 0.9))
    ])

    def step(v, s):
        base = s["boost"]
        signed = F.when(v < 0, -base).otherwise(base)
        scalar = F.coalesce(
            F.when(s["upper"] & cap_diff, F.when(v > 0, signed + C_INCR).otherwise(signed - C_INCR))
            .otherwise(signed),
            F.lit(0.0),
        )
        b = v + scalar * s["scale"]
        adjusted = (
            F.when(s["k"] == 1, F.when(F.col("_np1"), b * N_SCALAR).otherwise(b))
            .when(s["k"] == 2, F.when((p2 == "never") & p1.isin(so_this), b * 1.5)
                  .when(F.col("_np2"), b * N_SCALAR).otherwise(b))
            .otherwise(
                F.when(((p3 == "never") & p2.isin(so_this)) | p1.isin(so_this), b * 1.25)
                .when(F.col("_np3"), b * N_SCALAR).otherwise(b))
        )
        # Most tokens have no such phrase around them and are spared the lookups.
        adjusted = F.when((s["k"] == 3) & F.col("_phrase"), _idiom(adjusted)).otherwise(adjusted)
        return F.when(s["applies"], adjusted).otherwise(v)

    v = F.aggregate(steps, capped.cast("double"), step)
    least_prev = p1.isNotNull() & F.col("_v1").isNull() & (F.col("_lp1") == "least")
    skip = F.col("_bw").isNotNull() | ((F.col("_lw") == "kind") & (F.lower(F.col("_n1")) == "of"))
    but_weight = (
        F.when(F.col("_but") < 0, F.lit(1.0))
        .when(F.col("_pos") < F.col("_but"), F.lit(0.5))
        .when(F.col("_pos") > F.col("_but"), F.lit(1.5))
        .otherwise(F.lit(1.0))
    )
    t = t.select("*", v.alias("_v"))
    v = F.col("_v")
    least = F.when(
        least_prev & p2.isNotNull(),
        F.when(~F.col("_lp2").isin("at", "very"), v * N_SCALAR).otherwise(v),
    ).when(least_prev & p2.isNull(), v * N_SCALAR).otherwise(v)
    valence = F.when(skip | v0.isNull(), F.lit(0.0)).otherwise(least)
    return t.select("*", (valence * but_weight).alias("_valence"))


def _normalise(s: Column) -> Column:
    score = s / F.sqrt(s * s + F.lit(ALPHA))
    return F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score)), 4)


def _token_valences(docs: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Every token of the lexicon with its valence there, `_v0`, and its valence `_valence` after the context rules.

    Other tokens have no valence of their own, so the rules run on the few that are left.
    """
    lex = lexicon.select("token", "valence")
    ship = F.broadcast if is_small(lex, MAX_LEXICON_ROWS) else (lambda d: d)
    sides = {k: ship(_lexicon_side(lex, f"_k{k}", f"_v{k}")) for k in range(4)}
    tok = _explode_tokens(docs, keys, text_col, with_context=True)
    tok = tok.withColumn("_lw", F.lower("_w")).join(sides[0], F.col("_lw") == F.col("_k0"))
    tok = tok.select("*", *[F.get("_toks", F.col("_pos") + distance).alias(f"_{n}") for n, distance in _CONTEXT.items()]).drop("_toks")
    tok = tok.select("*", *[F.lower(F.col(f"_{n}")).alias(f"_l{n}") for n in _NEIGHBOURS if n != "w"])
    for k in (1, 2, 3):
        tok = tok.join(sides[k], F.col(f"_lp{k}") == F.col(f"_k{k}"), "left")
    return _context_valence(tok)


def trace_polarity(docs: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str = "full_review") -> DataFrame:
    """(keys..., position, token, valence, rule_valence) of every token that the lexicon has.

    `position` counts all tokens of the text from 0. The sum of a text's
    `rule_valence`, after emphasis by '!' and '?', is what `score_polarity` normalises.
    """
    return _token_valences(docs, lexicon, keys, text_col).where(F.col("_v0").isNotNull()).select(
        *keys, F.col("_pos").alias("position"), F.col("_w").alias("token"), F.col("_v0").alias("valence"),
        F.col("_valence").alias("rule_valence"))


def score_polarity(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: list[str],
    text_col: str = "full_review",
    out: str = "polarity_score",
) -> DataFrame:
    """Append the VADER compound score of `text_col`, rounded to four places.

    `keys` must identify rows of `docs` uniquely. Rows without lexicon hits
    score 0.
    """
    sums = _token_valences(docs, lexicon, keys, text_col).groupBy(*keys).agg(F.sum("_valence").alias("_sum"))
    excl = F.least(_count_char(F.col(text_col), "!"), F.lit(EXCLAIM_MAX)) * EXCLAIM_STEP
    qn = _count_char(F.col(text_col), "?")
    quest = F.when(qn > 3, F.lit(QUESTION_MAX)).when(qn > 1, qn * QUESTION_STEP).otherwise(F.lit(0.0))
    s, emph = F.coalesce(F.col("_sum"), F.lit(0.0)), F.col("_emphasis")
    adjusted = s + F.signum(s) * emph
    # The marks are counted in a column of their own before the join. A filter on the score repeats
    # the score's expression, and with the counts in it that is too much code for the JVM to compile.
    # Tokens are exploded where the documents are and summed per document
    # within each task first, so only per-document partial sums cross the
    # shuffle; the documents are shuffled once, for this join, and the sums
    # side is hashed so the documents need no sort.
    return docs.withColumn("_emphasis", excl + quest).join(sums.hint("shuffle_hash"), keys, "left").withColumn(
        out, _normalise(adjusted)).drop("_sum", "_emphasis")


def score_lexicon_sum(
    docs: DataFrame, lexicon: DataFrame, keys: list[str], text_col: str = "full_review"
) -> DataFrame:
    """(keys..., hits, score, label): plain sum of valences, normalised.

    Every occurrence of a lexicon token counts; case and word order do not
    matter. No hit gives score 0 and label -1.
    """
    side = bounded_broadcast(_lexicon_side(lexicon, "_k0", "_v0"), MAX_LEXICON_ROWS)
    tok = _explode_tokens(docs, keys, text_col, with_context=False)
    sums = (
        tok.join(side, F.lower(F.col("_w")) == F.col("_k0"), "inner")
        .groupBy(*keys)
        .agg(F.sum("_v0").alias("_sum"), F.count(F.lit(1)).alias("hits"))
    )
    out = docs.select(*keys).join(sums, keys, "left")
    score = F.when(F.col("hits").isNull(), F.lit(0.0)).otherwise(_normalise(F.col("_sum")))
    return out.select(
        *keys,
        F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("hits"),
        score.alias("score"),
    ).withColumn(
        "label",
        F.when(F.col("score") >= 0.05, 1).when(F.col("score") <= -0.05, 0).otherwise(-1),
    )
