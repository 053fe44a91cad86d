"""Personal data in texts: fixed formats, and secrets found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers are found by format
alone. Secrets (keys, passwords, tokens) have no single format, so several labelers
vote on every candidate: its shape (regular expressions), known words before it (a
gazetteer) and the marks around it (context). Expectation-maximisation over all
candidates estimates how reliable each labeler is; the posteriors it gives train the
span classifier that decides. All work on texts is Spark SQL; the driver sees only
counts of vote patterns, whose number is fixed.

The expressions start at the beginning of a run of characters and repeat single
character classes, so that long runs neither slow them down nor exhaust the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])[A-Za-z0-9-][A-Za-z0-9.-]*?"
             r"(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?:[0-9][\x20-]?){15,18}[0-9](?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+"
SECRET_WORDS = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|private"
WINDOW = 40           # characters before a candidate that the gazetteer looks at
SPANS = "array<struct<start:int,end:int,hit:string,gap:string>>"
LAST = 2**31 - 1
BLOCK = 1024          # characters in which a text is cut to reach places in it


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it appears there."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, as in a running sum.

    Appending to an array copies it, so blocks as long as their number are folded apart,
    then each is combined with the total of those before it.
    """
    def both(total: Column, number: Column) -> Column:
        return F.coalesce(combine(total, number), number)

    def fold(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda seen, n: F.array_append(seen, both(F.get(seen, F.size(seen) - 1), n)))

    def in_blocks(numbers: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(numbers))), F.lit(1)).cast("int")
        first = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), width)
        return _let(F.transform(first, lambda at: fold(F.slice(numbers, at + 1, width))), joined)

    def joined(blocks: Column) -> Column:
        return _let(fold(F.transform(blocks, lambda block: F.get(block, F.size(block) - 1))), lambda totals: F.flatten(
            F.transform(blocks, lambda block, i: F.transform(block, lambda n: both(F.get(totals, i - 1), n)))))

    return _let(numbers, in_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, hit, gap), in code points.

    ``gap`` is the text between the match before and this one.
    """
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                  F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")),
                     lambda part: part["hit"].isNotNull())

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.char_length(p["gap"]) + F.char_length(p["hit"])), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.char_length(p["hit"])).alias("start"), end.alias("end"), p["hit"].alias("hit"), p["gap"].alias("gap")))

    return F.when(F.rlike(text, F.lit(pattern)), _let(parts, placed)).otherwise(F.array().cast(SPANS))


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.rlike(part, F.lit("^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$")))
    if kind == "card":
        return luhn(_digits(hit))
    if kind == "phone":
        return F.char_length(_digits(hit)).between(8, 15)
    return F.lit(True)


def _candidates(text: Column) -> Column:
    """Possible secrets with the labelers' votes and the classifier's features.

    Votes: 1 for, 0 against, -1 for none. Features are small whole numbers.
    """
    def describe(found: Column, span: Column, i: Column) -> Column:
        hit = span["hit"]
        # Four secrets before this one are longer than the window.
        earlier = (F.get(found, i - back)[part] for back in (4, 3, 2, 1) for part in ("gap", "hit"))
        left = F.right(F.concat_ws("", *earlier, span["gap"]), F.lit(WINDOW))
        hexadecimal, capitals = F.rlike(hit, F.lit("^[0-9a-f]+$")), F.rlike(hit, F.lit("^[0-9A-Z]+$"))
        named = F.rlike(F.lower(left), F.lit(rf"(?:{SECRET_WORDS})[^\n]*$"))
        marked = F.rlike(left, F.lit("[=:\"'] ?[\"']?$"))
        changes = F.char_length(F.regexp_replace(hit, "[0-9]+|[A-Za-z]+", "#"))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"),
            F.array(F.when(hexadecimal | capitals, 1).otherwise(0),
                    F.when(named, 1).otherwise(-1),
                    F.when(marked, 1).otherwise(0),
                    F.when(changes > 3, 1).when(changes < 3, 0).otherwise(-1)).alias("votes"),
            F.array(F.when(hexadecimal, 0).when(capitals, 1).otherwise(2),
                    F.least(changes, F.lit(9)) - 2,
                    F.least(F.floor(F.char_length(hit) / 4), F.lit(15)).cast("int"),
                    F.when(marked, 1).otherwise(0), F.when(named, 1).otherwise(0)).alias("features"))

    return _let(matches(text, SECRET), lambda found: F.transform(found, lambda span, i: describe(found, span, i)))


def label_model(patterns: list[tuple[tuple[int, ...], tuple[int, ...], int]],
                rounds: int = 50) -> list[list[float]]:
    """Train the classifier from how often each pair of votes and features occurs.

    Expectation-maximisation: labelers start as fairly reliable; each round weighs
    their votes into a posterior per pattern, then measures each labeler against the
    posteriors. The classifier is naive Bayes over the features, fitted to the last
    posteriors. Returns log odds per feature value, the first list holding the prior.
    """
    if not patterns:
        return [[-1.0]]
    voters, total = len(patterns[0][0]), sum(n for *_, n in patterns)
    prior, right = 0.5, [[0.7, 0.7] for _ in range(voters)]  # for harmless and for secret spans
    for _ in range(rounds):
        posterior = []
        for votes, _, _ in patterns:
            odds = log(prior / (1 - prior))
            for (clean, secret), vote in zip(right, votes, strict=True):
                if vote >= 0:
                    odds += log(secret / (1 - clean)) if vote else log((1 - secret) / clean)
            posterior.append(1 / (1 + exp(-max(-30, min(30, odds)))))
        prior = (sum(p * n for p, (*_, n) in zip(posterior, patterns, strict=True)) + 1) / (total + 2)
        for j in range(voters):
            cast = [(p, v[j], n) for p, (v, _, n) in zip(posterior, patterns, strict=True) if v[j] >= 0]
            for side, of in ((0, lambda p: 1 - p), (1, lambda p: p)):
                hits = sum(of(p) * n for p, vote, n in cast if vote == side)
                share = (hits + 3) / (sum(of(p) * n for p, _, n in cast) + 4)
                right[j][side] = min(0.99, max(0.5, share))
    model = [[log(prior / (1 - prior))]]
    for j in range(len(patterns[0][1])):
        table = []
        for value in range(16):
            secret = sum(p * n for p, (_, f, n) in zip(posterior, patterns, strict=True) if f[j] == value)
            clean = sum((1 - p) * n for p, (_, f, n) in zip(posterior, patterns, strict=True) if f[j] == value)
            table.append(log((secret + 0.5) / (total * prior + 8)) - log((clean + 0.5) / (total * (1 - prior) + 8)))
        model.append(table)
    return model


def train(docs: DataFrame) -> list[list[float]]:
    """Fit the secret classifier on the candidates of every text."""
    votes = docs.select(F.explode(_candidates(F.coalesce("text", F.lit("")))).alias("c")).groupBy(
        "c.votes", "c.features").count()
    rows = votes.collect()
    return label_model([(tuple(r.votes), tuple(r.features), r["count"]) for r in rows])


def find_personal_data(docs: DataFrame, model: list[list[float]]) -> DataFrame:
    """Add ``spans``: every finding as (kind, start, end), by kind, then start.

    Kinds are email, ip, card, phone and secret, in this order; positions count code
    points from 0, ends are exclusive. Spans of different kinds may overlap, but a
    secret that overlaps a span of a fixed format is left out. Every row is kept; null
    and empty texts have no spans. A column ``spans`` in the input is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def tagged(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def odds(features: Column) -> Column:
        return reduce(lambda a, b: a + b, (F.get(F.array(*map(F.lit, table)), F.get(features, j))
                                           for j, table in enumerate(model[1:])), F.lit(model[0][0]))

    def formatted(kind: str, pattern: str) -> Column:
        return tagged(kind, F.filter(matches(text, pattern), lambda s: _valid(kind, s["hit"])))

    def apart(fixed: Column, secrets: Column) -> Column:
        """The secrets that overlap no fixed span: none before reaches in, none after starts within."""
        def mixed(spans: Column) -> Column:
            ends = running(F.transform(spans, lambda s: F.when(s["kind"] == "secret", 0).otherwise(s["end"])), F.greatest)
            starts = F.reverse(running(F.reverse(F.transform(
                spans, lambda s: F.when(s["kind"] == "secret", LAST).otherwise(s["start"]))), F.least))
            return F.filter(F.arrays_zip(spans.alias("span"), ends.alias("reached"), starts.alias("next")), lambda s: (
                s["span"]["kind"] == "secret") & (s["reached"] <= s["span"]["start"]) & (s["next"] >= s["span"]["end"]))

        by_start = F.array_sort(F.transform(F.concat(fixed, secrets), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.transform(_let(by_start, mixed), lambda s: F.struct(
            s["span"]["kind"].alias("kind"), s["span"]["start"].alias("start"), s["span"]["end"].alias("end")))

    fixed = F.concat(*(formatted(kind, pattern) for kind, pattern in FORMATS.items()))
    secrets = tagged("secret", F.filter(_candidates(text), lambda s: odds(s["features"]) >= 0))
    return docs.withColumn("spans", _let(fixed, lambda fixed: _let(secrets, lambda secrets: F.when(
        (F.size(fixed) > 0) & (F.size(secrets) > 0), F.concat(fixed, apart(fixed, secrets))).otherwise(F.concat(fixed, secrets)))))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of a text's ``spans`` by its kind in angle brackets.

    Of overlapping spans the one that starts first names the gap, and all are removed.
    """
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def cut(spans: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        gaps = F.arrays_zip(reached.alias("at"), F.concat(spans, F.array(F.struct(
            F.char_length("text").alias("start"), F.char_length("text").alias("end"), F.lit(None).cast("string").alias("kind")))).alias("span"))
        blocks = F.regexp_extract_all(F.col("text"), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return _let(blocks, lambda blocks: F.array_join(F.transform(
            F.filter(gaps, lambda g: g["span"]["start"] >= g["at"]),
            lambda g: F.concat(between(blocks, g["at"], g["span"]["start"]),
                               F.coalesce(F.concat(F.lit("<"), g["span"]["kind"], F.lit(">")), F.lit("")))), ""))

    # By start, the longest first.
    ordered = F.transform(F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))
    return docs.withColumn("text", F.when(F.size("spans") > 0, _let(ordered, cut)).otherwise(F.col("text")))
