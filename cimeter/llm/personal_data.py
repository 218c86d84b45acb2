"""Finding personal data by weak supervision, in DataFrame and SQL functions only.

Strict patterns with their checks (number ranges, digit counts, the Luhn digit)
always count.  Looser patterns propose further spans: a phone number without its
country code, an address written out to hide it, a card number with a wrong
digit.  Three labelers vote on each: its form, a gazetteer of known parts, and
its context, which is the words before it and other personal data close by.  No
labels exist, so expectation-maximisation estimates for each kind how reliable
every labeler is, from where they agree and from the strict spans, which are
known to be right.  A logistic classifier of each kind, trained on the resulting
probabilities, decides.

Both fits work on counts of vote patterns, of which there are at most 54 per
kind however large the corpus is.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cimeter.llm.spans import bound, in_order, matches, outside, piece, running, wide
from cimeter.llm.storage import as_struct, from_struct, staged

KINDS = ("email", "ip", "card", "phone")

# The strict patterns.  Look-behinds and possessive repeats keep them linear on
# long runs without changing what they match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Proposals: addresses written out to hide them or without a full domain, IPv6, any number as long as a
# card's, national phone numbers.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[\[(](?:at|AT)[\])] ?)[A-Za-z0-9-]{1,63}+"
             r"(?: ?[\[(](?:dot|DOT)[\])] ?[A-Za-z0-9-]{1,63}+|\.[A-Za-z0-9-]{1,63}+){0,8}+",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z+.-])[0-9](?:[ .-]?+[0-9]){12,18}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}

# The labelers: pattern and gazetteer look at the span, context at the words before it.
STRICT_FORM = {
    "email": r"(?i)^[a-z0-9][a-z0-9._%+-]*(?:@| ?[\[(]at[\])] ?).*(?:[\[(]dot[\])] ?|\.)[a-z]{2,}$",
    "ip": r"^(?!(?:0{1,4}:){7}|0\.|[0-9]\.[0-9]\.[0-9]\.[0-9]$)",
    "card": r"^(?:[0-9]{13,16}|(?:[0-9]{4}[ .-]){3}[0-9]{4}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})$",
    "phone": r"^(?:\+|\(?[2-9][0-9]{2}\)?[ .-]{0,2}[2-9])",
}
GAZETTEER = {
    "email": r"(?i)(?:gmail|yahoo|outlook|hotmail|proton|icloud|example|com|org|net|edu|de|fr|es|uk)$",
    "ip": r"(?i)^(?:(?:2[0-9a-f]{3}|fe80|f[cd][0-9a-f]{2}):|[0-9]+\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|6011|65|3[4-7])",
    "phone": r"^(?:\+[1-9]|\(?(?:2(?:0[1-9]|1[02-9])|3(?:0[1-9]|1[02-9])|4(?:0[1-9]|1[02-9])|5(?:0[1-9]|1[02-9])|"
             r"6(?:0[1-9]|1[02-9])|7(?:0[1-9]|1[02-9])|8(?:0[0-9]|1[02-9])|9(?:0[1-9]|1[02-9])))",
}
CONTEXT_FOR = {
    "email": r"(?i)\b(?:e-?mail|contact|write|reach|correo|kontakt|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from|login|client|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|call|tel|mobile|cell|fax|text|telefon|téléphone|teléfono)\b",
}
CONTEXT_AGAINST = r"(?i)\b(?:order|invoice|version|part|serial|isbn|id|no|build|page|pages|total)\b"
CONTEXT_CHARS = 40
# Other personal data this close speaks for a span: contact and payment details stand together.
NEAR_CHARS = 100
VOTERS = ("by_form", "by_gazetteer", "by_context")
ROUNDS = 25
MIN_PROBABILITY = 0.5


def luhn(digits: Column) -> Column:
    """Whether the last of a string's digits is the Luhn check digit of the others."""
    values = F.transform(F.sequence(F.length(digits), F.lit(1), F.lit(-1)), lambda i: F.substring(digits, i, 1).cast("int"))
    weighted = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _found(text: Column, patterns: dict[str, str], kind: str, strict: bool) -> Column:
    """Matches of one kind's pattern; those of a strict one have to pass its checks."""
    found = matches(text, patterns[kind])
    return F.transform(F.filter(found, lambda s: _valid(kind, s["match"])) if strict else found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
        F.lit(strict).alias("strict")))


def with_candidates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as a struct ``document``, with ``base_spans`` and ``candidates``.

    ``base_spans`` (kind, start, end) are the strict ones.  ``candidates`` are
    those and the proposals that reach beyond them, each with its votes.
    Positions count code points, the end exclusive.  A null text has no spans.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    rows = documents.select(as_struct(documents))
    found = rows.select("document", F.concat(*[_found(text, STRICT, kind, True) for kind in KINDS]).alias("strict"),
                        F.concat(*[_found(text, LOOSE, kind, False) for kind in KINDS]).alias("loose"))
    both = F.array_sort(F.concat("strict", outside(F.col("loose"), F.col("strict"))), lambda a, b: a["start"] - b["start"])
    placed = found.select("document", "strict", both.alias("both"))
    votes = bound(F.when(F.size("both") > 0, wide(text)), lambda whole: bound(F.col("both"), lambda all_: F.transform(
        all_, lambda s, i: _votes(whole, s, F.get(all_, i - 1), F.get(all_, i + 1)))))
    return placed.select("document", in_order(F.col("strict"), KINDS).alias("base_spans"), votes.alias("candidates"))


def _of_kind(kind: Column, text: Column, patterns: dict[str, str]) -> Column:
    """Whether a text has the pattern of its kind."""
    found = F.lit(False)
    for name in KINDS:
        found = F.when(kind == name, text.rlike(patterns[name])).otherwise(found)
    return found


def _votes(text: Column, span: Column, before: Column, after: Column) -> Column:
    """A candidate with one vote of each labeler: 1 for, -1 against, 0 no opinion."""
    words = piece(text, F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS), span["start"])
    near = (F.coalesce(span["start"] - before["end"] <= NEAR_CHARS, F.lit(False))
            | F.coalesce(after["start"] - span["end"] <= NEAR_CHARS, F.lit(False)))
    form, gazetteer = (F.when(_of_kind(span["kind"], span["match"], p), 1).otherwise(-1) for p in (STRICT_FORM, GAZETTEER))
    context = (F.when(_of_kind(span["kind"], words, CONTEXT_FOR), 1).when(words.rlike(CONTEXT_AGAINST), -1)
               .when(near, 1).otherwise(0))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    span["strict"].alias("strict"), form.alias("by_form"), gazetteer.alias("by_gazetteer"),
                    context.alias("by_context"))


# Of one kind: the votes of a candidate and whether it is strict, and how many such candidates there are.
Counts = dict[tuple[tuple[int, ...], bool], int]


def vote_counts(candidates: DataFrame) -> dict[str, Counts]:
    """How often each pattern of votes occurs; at most 54 patterns per kind."""
    rows = candidates.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.strict", *[f"c.{v}" for v in VOTERS]).count()
    counts: dict[str, Counts] = {kind: {} for kind in KINDS}
    for row in sorted(rows.collect()):
        counts[row["kind"]][tuple(row[v] for v in VOTERS), row["strict"]] = row["count"]
    return counts


def reliabilities(counts: Counts) -> dict[tuple[int, ...], float]:
    """The probability of each vote pattern to be personal data, by expectation-maximisation.

    Each labeler has a chance of every vote given the truth.  The start trusts
    labelers a little; a count of one per case keeps chances off 0 and 1.
    Strict candidates are right whatever the votes.
    """
    prior = 0.5
    chance = [{(vote, truth): 0.6 if (vote > 0) == truth and vote else 0.2 for vote in (-1, 0, 1)
               for truth in (False, True)} for _ in VOTERS]
    posterior = {}
    for _ in range(ROUNDS):
        for votes, _ in counts:
            yes, no = (p * math.prod(c[v, truth] for c, v in zip(chance, votes))
                       for p, truth in ((prior, True), (1 - prior, False)))
            posterior[votes] = yes / (yes + no)
        mass: defaultdict = defaultdict(float)
        for (votes, strict), n in counts.items():
            right = 1.0 if strict else posterior[votes]
            for truth, share in ((True, n * right), (False, n * (1 - right))):
                mass[truth] += share
                for k, vote in enumerate(votes):
                    mass[k, vote, truth] += share
        prior = (1 + mass[True]) / (2 + mass[True] + mass[False])
        for k, c in enumerate(chance):
            for vote, truth in c:
                c[vote, truth] = (mass[k, vote, truth] + 1 / 3) / (mass[truth] + 1)
    return posterior


def train_classifier(counts: dict[str, Counts]) -> dict[str, list[float]]:
    """For each kind, intercept and one weight per labeler of a logistic classifier of spans.

    It learns the estimated probabilities, each pattern weighing as much as it
    occurs, by gradient steps with a small penalty.
    """
    weights = {}
    for kind, of_kind in counts.items():
        posterior, total, w = reliabilities(of_kind), sum(of_kind.values()), [0.0] * (len(VOTERS) + 1)
        for _ in range(500 if total else 0):
            slope = [0.001 * x for x in w]
            for (votes, strict), n in of_kind.items():
                x = (1, *votes)
                error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))) - (1.0 if strict else posterior[votes])
                slope = [s + n / total * error * v for s, v in zip(slope, x)]
            w = [a - s for a, s in zip(w, slope)]
        weights[kind] = w
    return weights


def with_spans(candidates: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``candidates`` with ``spans``: the base spans and the proposals that the classifier accepts."""
    def accepted(c: Column) -> Column:
        score = F.lit(None)
        for kind, w in weights.items():
            score = F.when(c["kind"] == kind, sum((x * c[v] for x, v in zip(w[1:], VOTERS)), F.lit(w[0]))).otherwise(score)
        return ~c["strict"] & (score > math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))

    added = F.transform(F.filter("candidates", accepted), lambda c: F.struct(c["kind"], c["start"], c["end"]))
    return candidates.withColumn("spans", in_order(F.concat("base_spans", added), KINDS))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Spans that overlap are replaced as a whole by the kind of the first one.
    Null texts stay null and n_chars, if there is such a column, follows the new
    text.  All other columns and repeated rows stay.  The classifier is trained
    on all of ``documents`` first; an empty table stays empty.
    """
    candidates = staged(with_candidates(documents), "personal-data")
    text, reach = F.col("document.text"), running(F.transform("spans", lambda s: s["end"]), F.greatest)

    def cleaned(whole: Column, reach: Column) -> Column:
        """For each span the text after those before it and its kind, then the rest of the text."""
        def part(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            return F.when((i > 0) & (s["start"] < done), "").otherwise(
                F.concat(piece(whole, done, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))

        return F.concat(F.array_join(F.transform("spans", part), ""), piece(whole, F.array_max(reach), F.length(text)))

    marked = with_spans(candidates, train_classifier(vote_counts(candidates)))
    clean = F.when(F.size("spans") > 0, bound(wide(text), lambda whole: bound(reach, lambda r: cleaned(whole, r)))).otherwise(text)
    new = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("clean").cast(documents.schema["n_chars"].dataType)
    old = dict(zip(documents.columns, from_struct(documents)))
    return marked.select("document", clean.alias("clean")).select(*[new.get(c, old[c]).alias(c) for c in documents.columns])
