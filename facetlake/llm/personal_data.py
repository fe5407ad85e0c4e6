"""Personal data in texts: exact patterns, and secrets found by labelers that vote.

Emails, IP addresses, card and phone numbers follow fixed rules and always count. Beyond them, runs of letters
and digits may be keys, tokens or passwords. Labelers vote on each (its shape, words in front of it
from a gazetteer, its surroundings); expectation-maximisation estimates from all votes how reliable each
labeler is, and a logistic classifier trained on the resulting probabilities decides. Only
counts by vote pattern reach the driver, a few hundred rows at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive forms of the rules: a match may only begin where a run does, or where the last match ended,
# which finds the same spans without trying every character of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Runs of at least 12 letters and digits that have both, with what stands in front of them.
FRONT = 24
SECRET = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"

KINDS = ("email", "ip", "card", "phone", "secret")
#: Votes: 1 for personal, 0 against, -1 none.
GAZETTEER = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|key|auth|bearer|credential)[^A-Za-z0-9]{0,6}$"
LABELERS = ("known_shape", "named", "assigned", "mixed")


def _spans(text: Column, kind: str, pattern: str, valid, when: Column) -> Column:
    """Matches of a pattern that pass ``valid``, as structs of kind, start, end (code points) and value."""
    span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"))
    none = F.filter(F.array(span), lambda _: F.lit(False))
    # The texts between matches have the same order as the matches, so their lengths add up to positions.
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def place(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        here = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(valid(part["value"]), F.concat(found["spans"], F.array(here))).otherwise(found["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    matched = F.filter(parts, lambda p: p["value"].isNotNull())
    return F.when(when, F.aggregate(matched, start, place, lambda found: found["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits carry a valid check digit."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    size = F.length(_digits(value))
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.least(size, F.lit(19)), F.lit(1))), F.lit(0), add)
    return F.when(size.between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def _ip_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda x: x.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def base_spans(text: Column) -> Column:
    """Emails, then IP addresses, cards and phones, each in order of their start."""
    digit = text.rlike("[0-9]")
    return F.concat(
        _spans(text, "email", EMAIL, lambda _: F.lit(True), F.contains(text, F.lit("@"))),
        _spans(text, "ip", IP, _ip_parts, digit),
        _spans(text, "card", CARD, _luhn, digit),
        _spans(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15), F.contains(text, F.lit("+"))),
    )


def candidates(text: Column) -> Column:
    """Spans that may be secrets, each with the labelers' votes."""
    found = _spans(text, "secret", SECRET, lambda _: F.lit(True), text.rlike("[0-9]"))

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0).otherwise(-1)

    def labelled(span: Column) -> Column:
        value = span["value"]
        begin = F.greatest(span["start"] - FRONT, F.lit(0))
        front = F.substr(text, begin + 1, span["start"] - begin)
        changes = F.length(F.regexp_replace(value, r"([A-Za-z]+|[0-9]+)", "x"))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), value.alias("value"),
            vote(value.rlike(r"^(?:AKIA[0-9A-Z]{16}|gh[pousr][0-9A-Za-z]{36}|(?:[0-9a-f]{2}){8,})$"), F.length(value) < 16).alias("known_shape"),
            vote(front.rlike(GAZETTEER), F.lit(False)).alias("named"),
            vote(front.rlike("[=:][\"' ]*$"), front.rlike("[.!?] *$")).alias("assigned"),
            vote(changes >= 4, changes <= 2).alias("mixed"),
        )

    return F.transform(found, labelled)


def _design(votes: np.ndarray) -> np.ndarray:
    """A column for each labeler's vote for and against, and a constant."""
    return np.hstack([votes == 1, votes == 0, np.ones((len(votes), 1))]).astype(float)


def fit_secrets(docs: DataFrame) -> list[float]:
    """Classifier weights learned from the votes on all candidates of ``docs`` (text)."""
    text = F.coalesce("text", F.lit(""))
    votes = docs.select(F.explode(candidates(text)).alias("c")).groupBy(*[F.col(f"c.{name}").alias(name) for name in LABELERS]).count()
    rows = votes.orderBy(*LABELERS).collect()  # at most three votes of each labeler
    if not rows:
        return [0.0] * (2 * len(LABELERS)) + [-1.0]
    table = np.array([[r[name] for name in LABELERS] for r in rows])
    weight = np.array([r["count"] for r in rows], float)
    chance = np.clip(((table == 1).sum(axis=1) + 0.5) / ((table >= 0).sum(axis=1) + 1), 0.05, 0.95)
    for _ in range(50):  # how often each labeler says what, for secrets and for the rest
        prior = (weight @ chance + 1) / (weight.sum() + 2)
        odds = np.full(len(table), np.log(prior / (1 - prior)))
        for labeler in range(len(LABELERS)):
            for said in (-1, 0, 1):
                here = table[:, labeler] == said
                rates = [(weight[here] @ p[here] + (2 if agrees == said else 1)) / (weight @ p + 4) for p, agrees in ((chance, 1), (1 - chance, 0))]
                odds[here] += np.log(rates[0] / rates[1])
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    x, w = _design(table), np.zeros(2 * len(LABELERS) + 1)
    weight = weight / weight.sum() * 1000
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (weight * (chance - p)) - 0.1 * w)
    return w.tolist()


def find_personal_data(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with a column ``personal``: all spans (kind, start, end, value), by kind, then start.

    A null text has none. Candidates that overlap an exact pattern's span are left to it. Other columns are
    kept as they are; a column that is called ``personal`` already is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def secret(candidate: Column) -> Column:
        terms = [F.when(candidate[n] == said, w).otherwise(0.0) for said, part in ((1, 0), (0, 1)) for n, w in zip(LABELERS, weights[part * len(LABELERS) :], strict=False)]
        return sum(terms, F.lit(weights[-1])) > 0

    def clear(base: Column):
        return lambda c: secret(c) & ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    def joined(base: Column) -> Column:
        found = F.filter(candidates(text), clear(base))
        named = F.transform(found, lambda c: F.struct(F.lit(KINDS.index("secret")).alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value")))
        return F.concat(base, named)

    # The base spans are one element that the lambda reads, so they are worked out once a text.
    return docs.withColumn("personal", F.flatten(F.transform(F.array(base_spans(text)), joined)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        gap = F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        added = F.concat(done["parts"], F.array(gap, F.get(names, s["kind"])))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, added).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.filter(F.array(F.lit("")), lambda _: F.lit(False)).alias("parts"))
    whole = F.aggregate(ordered, start, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substr(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
