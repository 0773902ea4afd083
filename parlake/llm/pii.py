"""Personal data in texts, found by fixed patterns and by weakly supervised spans.

Emails, IP addresses, payment cards and international phone numbers follow from patterns
and checks alone. Access keys, bank accounts, national phone numbers and names of persons
do not: for these, a wide pattern proposes candidates, and three labelers vote on each one
(its shape, a gazetteer, and the words before it). Expectation-maximisation estimates how
reliable each labeler is from the counts of their agreements. Its posteriors train a
logistic classifier, which decides on the spans. All work on the rows is DataFrame
expressions; the model is fitted on the counts of at most a few thousand vote patterns.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = r"[A-Za-z0-9._%+-]"
# Possessive quantifiers and look-behinds give the same leftmost matches as plain ones, in
# time in proportion to the text and without recursion on long runs.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def card_ok(text: Column) -> Column:
    return F.length(digits(text)).between(16, 19) & luhn(digits(text))


BASE = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, lambda m: m.rlike(IP_PARTS)),
    "card": (CARD, card_ok),
    "phone": (PHONE, lambda m: F.length(digits(m)).between(8, 15)),
}

# Candidates that labelers vote on, by kind: pattern, shape, gazetteer, words before.
COUNTRY = "(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
# A country's bank account number: check digits, letters of the bank in some countries, digits.
ACCOUNT_DIGITS = r"[0-9]{2}\x20?(?:[A-Z]{4}|[A-Z])?(?:\x20?[0-9]){8}"
# A key may follow '=' and may end in '=' itself (padding). A name that a value is assigned to
# is no candidate: it belongs to the words before the value. Nor is a bank account number.
IN_KEY = r"[A-Za-z0-9_+/-]"
PADDING = r"={1,2}+(?![A-Za-z0-9_+/=-])"
KEY = (rf"(?<!{IN_KEY})(?![A-Za-z_-]++=[\x22\x27]?[A-Za-z0-9])"
       rf"(?!{COUNTRY}{ACCOUNT_DIGITS}[A-Z0-9]*+(?![A-Za-z0-9_+/=-]))"
       rf"(?:{IN_KEY}{{20,}}+(?:{PADDING})?+|(?=[A-Za-z0-9_+/=-]{{20}}){IN_KEY}{{18,19}}+{PADDING})")
# A number without spaces ends with its run; one in groups may end in a shorter group.
ACCOUNT = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{12,31}+|(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?)"
           r"(?![A-Za-z0-9])")
NATIONAL = (r"(?<![0-9A-Za-z+.(-])(?<!\+[0-9]{1,3}[\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])"
            r"[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])")
PERSON = r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20\p{Lu}\p{L}++(?:\x20\p{Lu}\p{L}++)?"
WEAK = {
    "key": (KEY, r"^(?=(?:[^0-9]*+[0-9]){4})(?=(?:[^A-Za-z]*+[A-Za-z]){4})", r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[abp]-|AIza)",
            r"(?i)(?<![A-Za-z])(?:token|secret|passwords?|passwd|api.?key|auth|bearer|credentials?)(?![A-Za-z])"),
    "account": (ACCOUNT, rf"^[A-Z]{{2}}{ACCOUNT_DIGITS}",
                rf"^{COUNTRY}", r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
    "national_phone": (NATIONAL, r"^(?:\([0-9]{3}\)\x20|[0-9]{3}[.-])", r"^\(?[2-9]", r"(?i)\b(?:tel|phone|call|fax|mobile|cell)\b"),
    "person": (PERSON, r"\x20\p{Lu}\p{L}+\x20\p{Lu}\p{L}+$", r"^(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme)\b",
               r"(?i)\b(?:name|dear|contact|patient|born|signed|from)\b"),
}
# Words before a candidate that speak against personal data.
OTHER_USE = r"(?i)(?<![A-Za-z])(?:sha-?(?:1|256|512)?|md5|commit|checksum|isbn|issn|serial|version|integrity|hash)(?![A-Za-z0-9])"
BEFORE = 40

SPANS = "array<struct<kind:string,start:int,end:int>>"
BLOCK = 256  # matches whose places are added up together


def matches(text: Column, pattern: str) -> Column:
    """The matches of a pattern, with the text between them.

    An array of structs: ``gap`` is the text since the last match, ``found`` the match. The
    last struct holds the rest of the text and a null match.
    """
    return F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")),
        lambda m: F.struct(m["gap"].alias("gap"), m["found"].alias("found")))


def spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """Structs of kind, start and end (code points, end excluded) of the matches to keep.

    Places are added up within blocks of matches, then the blocks are shifted to their own
    places. Appending to one array of all spans would copy it at each match.
    """
    none = F.array().cast(SPANS)

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["gap"])
        end = start + F.length(m["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            m["found"].isNotNull() & keep(m), F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    def add_block(acc: Column, block: Column) -> Column:
        placed = F.struct(acc["at"].alias("at"), block["spans"].alias("spans"))
        return F.struct((acc["at"] + block["at"]).alias("at"), F.array_append(acc["blocks"], placed).alias("blocks"))

    def shifted(block: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + block["at"]).alias("start"), (s["end"] + block["at"]).alias("end")))

    def place(found: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(found), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(
            F.slice(found, first, BLOCK), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,spans:{SPANS}>>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda acc: F.flatten(F.transform(acc["blocks"], shifted)))

    # As an element of an array, the matches are found once and not again for each block.
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(matches(text, pattern)), place), F.lit(0))).otherwise(none)


def evidence(m: Column, kind: str) -> dict[str, Column]:
    """What the classifier sees of a candidate of one kind: the three votes, length and digits."""
    text, before = m["found"], F.right(m["gap"], F.lit(BEFORE))
    _, shape, gazetteer, words = WEAK[kind]
    return {
        "shape": F.when(text.rlike(shape), 1).otherwise(-1),
        "gazetteer": F.when(text.rlike(gazetteer), 1).otherwise(0),
        "context": F.when(before.rlike(OTHER_USE), -1).when(before.rlike(words), 1).otherwise(0),
        "long": (F.length(text) >= 32).cast("int"),
        "numeric": (2 * F.length(digits(text)) >= F.length(text)).cast("int"),
    }


def of_kind(found: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(found, lambda s: s["kind"] == kind)


VOTES = ("shape", "gazetteer", "context")
TRAITS = (*VOTES, "long", "numeric")
CANDIDATES = f"array<struct<kind:string,{','.join(f'{trait}:int' for trait in TRAITS)}>>"
# What a labeler is taken to vote on personal data and on other candidates before any is
# seen, and how many candidates that belief is worth.
BELIEF = {-1: (0.1, 0.5), 0: (0.3, 0.4), 1: (0.6, 0.1)}
BELIEF_WEIGHT = 20.0
# Log-odds from which a span counts (a probability of 0.95).
CERTAIN = 3.0


@dataclass
class SpanModel:
    """Weights of the span classifier; ``reliability`` is P(vote | class) by labeler."""

    bias: float
    weights: dict[str, float]
    reliability: dict[str, dict]

    def accepts(self, m: Column, kind: str) -> Column:
        seen = evidence(m, kind)
        score = F.lit(self.bias)
        for trait, weight in self.weights.items():
            score = score + seen[trait] * F.lit(weight)
        return score > CERTAIN


def fit_spans(docs: DataFrame) -> SpanModel:
    """Estimate the labelers' reliability over all candidates of ``docs`` and train the classifier.

    Only counts of equal evidence reach the driver: at most 4 kinds times 2 x 2 x 3 x 2 x 2
    patterns, whatever the number of documents.
    """
    text = F.col("text")

    def candidates(kind: str) -> Column:
        pattern = WEAK[kind][0]
        found = F.filter(matches(text, pattern), lambda m: m["found"].isNotNull())
        seen = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), *[c.alias(n) for n, c in evidence(m, kind).items()]))
        return F.when(text.rlike(pattern), seen).otherwise(F.array().cast(CANDIDATES))

    found = docs.select(F.explode(F.concat(*[candidates(kind) for kind in WEAK])).alias("seen"))
    counts = found.select("seen.*").groupBy("kind", *TRAITS).count().collect()
    # Every pattern of votes is there with a small weight, so the classifier knows them all.
    every = [(kind, s, g, c, 0, 0, 0.1) for kind, s, g, c in product(WEAK, (-1, 1), (0, 1), (-1, 0, 1))]
    rows = sorted([tuple(r) for r in counts] + every)
    n = np.array([r[-1] for r in rows], float)
    votes = np.array([r[1:4] for r in rows])
    reliability = {name: dict(BELIEF) for name in VOTES}
    share = 0.25
    for _ in range(50):
        odds = np.full(len(rows), np.log(share / (1 - share)))
        for j, name in enumerate(VOTES):
            for vote, (yes, no) in reliability[name].items():
                odds[votes[:, j] == vote] += np.log(yes / no)
        positive = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        yes_n, no_n = (n * positive).sum(), (n * (1 - positive)).sum()
        share = (yes_n + 1) / (yes_n + no_n + 4)
        for j, name in enumerate(VOTES):
            for vote, belief in BELIEF.items():
                cast = votes[:, j] == vote
                reliability[name][vote] = tuple(
                    float(((n * p)[cast].sum() + BELIEF_WEIGHT * b) / (total + BELIEF_WEIGHT))
                    for p, b, total in zip((positive, 1 - positive), belief, (yes_n, no_n)))
    x = np.array([(1, *r[1:6]) for r in rows], float)
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        slope = x.T @ (n / n.sum() * (1 / (1 + np.exp(-x @ weights)) - positive))
        weights -= 2.0 * (slope + 1e-4 * weights)
    return SpanModel(float(weights[0]), dict(zip(TRAITS, weights[1:].tolist())), reliability)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id``, ``base`` and ``weak`` spans for every row of ``docs``.

    Both are arrays of kind, start and end, ordered by kind (as listed in ``BASE`` and
    ``WEAK``) and start. Matches of one kind don't overlap; matches of two kinds may. A
    null text has no spans. Repeated rows each give a row; other columns are ignored.
    Without a ``model``, one is fitted on ``docs``.
    """
    model = model or fit_spans(docs)
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[spans(text, pattern, kind, lambda m, ok=ok: ok(m["found"])) for kind, (pattern, ok) in BASE.items()])
    weak = F.concat(*[spans(text, rules[0], kind, lambda m, kind=kind: model.accepts(m, kind)) for kind, rules in WEAK.items()])
    return docs.select("doc_id", base.alias("base"), weak.alias("weak"))


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The rows of ``docs`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Kinds are masked one after another, so an address inside an email is masked with it, and
    digits inside a key or an account that look like a card are masked with those. All other
    columns, and texts without personal data, are unchanged. ``n_chars``, where present,
    counts the new text's characters.
    """
    model = model or fit_spans(docs)
    rules = {kind: (pattern, lambda m, ok=ok: ok(m["found"])) for kind, (pattern, ok) in BASE.items()}
    rules |= {kind: (pattern, lambda m, kind=kind: model.accepts(m, kind)) for kind, (pattern, *_) in WEAK.items()}
    first = ("email", "key", "account")

    def replaced(text: Column, kind: str) -> Column:
        pattern, keep = rules[kind]
        # concat_ws leaves out the null match after the last gap.
        parts = F.transform(matches(text, pattern), lambda m: F.concat_ws(
            "", m["gap"], F.when(m["found"].isNotNull() & keep(m), F.lit(f"[{kind.upper()}]")).otherwise(m["found"])))
        return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)

    masked = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text"))
    for kind in (*first, *(k for k in rules if k not in first)):
        masked = masked.withColumn("_text", replaced(F.col("_text"), kind))
    changed = ~F.col("_text").eqNullSafe(F.col("_row.text"))
    new = {"text": F.col("_text"), "n_chars": F.when(changed, F.length("_text").cast("long")).otherwise(F.col("_row.n_chars"))
           if "n_chars" in docs.columns else None}
    return masked.select(*[new[c].alias(c) if c in new else F.col("_row")[c].alias(c) for c in docs.columns])
