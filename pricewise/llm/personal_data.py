"""Personal data by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Beyond
them, looser candidates (other long numbers, credentials, names, written-out addresses) are
judged by labelers that each look at one thing: shape, check digits, gazetteer, context before
and after.  No labeler is trusted: expectation-maximisation estimates how reliable each one is
from the votes of the whole corpus.  A logistic span classifier is trained on the result; it also sees
the span's own characters and the words beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

KINDS = ("email", "ip", "card", "phone", "number", "credential", "name", "address")
_NAME_BYTES = "A-Za-z0-9._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(rf"[{_NAME_BYTES}]+\Z")
# A match never starts inside a run of digits, so looking behind changes no result and keeps
# very long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile("[0-9]")
_NUMBER = re.compile(r"(?<![\w+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}(?!\w)")
_CREDENTIAL = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}(?![\w+/=-])")
_ADDRESS = re.compile(r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(] ?at ?[\])] ?[\w-]++(?: ?[\[(] ?dot ?[\])] ?[\w-]++)+")
# Given names of English, French, German and Spanish speakers that are rarely ordinary words.
GIVEN_NAMES = frozenset(
    "Alejandro Alexander Alice Amelia Ana Andreas Andrew Andrés André Ángel Anna Anne Antoine Antonio Barbara Beatriz Benjamin "
    "Birgit Brigitte Carlos Carmen Catherine Charles Charlotte Chloé Christian Christine Claudia Daniel David Diego Dominique "
    "Eduardo Elena Elizabeth Emily Emma Fernando Florian Francisco François Françoise Friedrich Gabriel George Gérard Hannah Hans "
    "Heinrich Hélène Helen Helga Inés Isabel Isabelle Jacques James Javier Jean Jennifer Jessica Johann John Joseph José Juan "
    "Julia Julien Jürgen Karen Karl Katharina Klaus Laura Léa Linda Louis Lucas Lucía Luis Manuel Margaret Maria María Marie "
    "Martin Mary Matthew Matthias Michael Michel Michelle Miguel Monika Nathalie Nicolas Nicole Olivia Pablo Patricia Paula Peter "
    "Philippe Pierre Rafael René Richard Robert Sabine Sarah Sébastien Sofia Sofía Sophie Stefan Stéphane Susan Sylvie Thomas "
    "Ursula Véronique William Wolfgang".split()
)
_CAPITAL, _SMALL = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
# A surname may have more capitals (McDonald, O'Brien, García-Lorca) and particles before it (van der Berg).
_SURNAME = rf"(?:(?:d[aeu]|de la|del|du|la|le|van|van de[nr]?|von|zu) )?[{_CAPITAL}](?=[{_CAPITAL}'’-]*[{_SMALL}])[{_CAPITAL}{_SMALL}]*(?:['’-][{_CAPITAL}{_SMALL}]+)*"
_NAME = re.compile(rf"\b(?:{'|'.join(sorted(GIVEN_NAMES))}) {_SURNAME}(?!\w)")
_CAPITALISED = re.compile(rf"[{_CAPITAL}][{_SMALL}]+(?= )")  # quick to find, and every given name of a full name is one
CONTEXT_FOR = frozenset(
    "account address birth call card contact customer dear email fax iban key license mail member mobile mr mrs ms "
    "name passport password patient phone secret ssn tel telephone token user visa".split()
)
CONTEXT_AGAINST = frozenset("article build chapter figure isbn issn page part release section table version volume".split())
LABELERS = ("shape", "check digits", "gazetteer", "context before", "context after", "variety")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every strict match, leftmost and without overlap per kind."""
    found, number = [], _DIGIT.search(text)
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            begin = at
            while begin > free and (text[begin - 1].isalnum() and text[begin - 1].isascii() or text[begin - 1] in "._%+-"):
                begin -= 1
            if begin < at:
                free = domain.end()
                found.append((begin, 0, free))
        at = text.find("@", max(at + 1, free))
    if not number:
        return found
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def candidates(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Looser spans that overlap no strict match and no earlier candidate."""
    patterns = []
    if _DIGIT.search(text):
        patterns += [(4, _NUMBER), (5, _CREDENTIAL)]
    if "[at" in (lower := text.lower()) or "(at" in lower or "[ at" in lower or "( at" in lower:
        patterns.append((7, _ADDRESS))
    if not GIVEN_NAMES.isdisjoint(_CAPITALISED.findall(text)):
        patterns.append((6, _NAME))
    loose = [(m.start(), kind, m.end()) for kind, pattern in patterns for m in pattern.finditer(text)]
    taken, k, end = sorted((a, b) for a, _, b in strict), 0, 0
    for start, kind, stop in sorted(loose):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= end and not (k < len(taken) and taken[k][0] < stop):
            end = stop
            yield start, kind, stop


def votes(text: str, start: int, kind: int, end: int) -> str:
    """One sign per labeler: ``+`` personal, ``-`` not, ``0`` no opinion; the kind comes first."""
    span, digits = text[start:end], re.sub(r"[^0-9]", "", text[start:end])
    before = re.findall(r"[a-z]+", text[max(0, start - 40) : start].lower())[-4:]
    after = re.findall(r"[a-z]+", text[end : end + 20].lower())[:2]
    if kind == 4:
        known = re.fullmatch(r"(?:[0-9]{4}[ -]){3}[0-9]{1,7}|[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}", span)
        dated = re.fullmatch(r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}.*|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]+\.[0-9]+", span)
        shape, check = "+" if known else "-" if dated else "0", ("+" if _luhn(digits) else "-") if len(digits) > 12 else "0"
    elif kind == 5:
        shape, check = "+" if re.fullmatch(r"[0-9a-fA-F]{32,128}|[A-Za-z]{2,10}_[A-Za-z0-9]{16,}", span) else "0", "0"
    else:
        shape, check = "+" if kind == 7 else "0", "0"
    listed = "+" if kind == 6 else "0"
    context = "+" if CONTEXT_FOR.intersection(before) else "-" if CONTEXT_AGAINST.intersection(before) else "0"
    follows = "+" if CONTEXT_FOR.intersection(after) else "0"
    variety = "-" if len(set(span.lower())) < 5 else "0"
    return f"{kind}{shape}{check}{listed}{context}{follows}{variety}"


def estimate_reliability(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern marks personal data, and each labeler's accuracy.

    Labelers are taken as independent given the truth and as better than chance; an abstention
    says nothing.  Each kind has its own share of personal data.  The rounds start from the majority of votes, with a prior of ten votes at 80 %
    accuracy per labeler.
    """
    signs = np.array([[{"+": 1, "-": -1, "0": 0}[s] for s in p[1:]] for p in patterns])
    kinds = np.array([[float(int(p[0]) == k) for k in range(len(KINDS))] for p in patterns])
    chance = 1 / (1 + np.exp(-2.0 * signs.sum(1)))
    accuracy = np.full(signs.shape[1], 0.8)
    for _ in range(rounds):
        right = (signs == 1) * chance[:, None] + (signs == -1) * (1 - chance[:, None])
        accuracy = (counts @ right + 8) / (counts @ (signs != 0) + 10)
        accuracy = np.clip(accuracy, 0.55, 0.99)
        share = np.clip((kinds.T @ (counts * chance) + 1) / (kinds.T @ counts + 2), 0.05, 0.95) @ kinds.T
        odds = np.log(share / (1 - share)) + signs @ np.log(accuracy / (1 - accuracy))
        chance = 1 / (1 + np.exp(-odds))
    return chance, accuracy


def clues(text: str, start: int, end: int) -> list[str]:
    """What the classifier sees of a candidate besides the votes: its length, characters and groups
    of digits, and the words beside it."""
    span = text[start:end]
    kinds = "".join(sign for sign, form in zip("Aa9", ("[A-Z]", "[a-z]", "[0-9]")) if re.search(form, span))
    groups = "-".join(str(len(run)) for run in re.findall("[0-9]+", span[:40]))
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-3:]
    after = re.findall(r"[^\W\d_]+", text[end : end + 20].lower())[:1]
    own = [f"length {len(span).bit_length()}", f"characters {kinds}", f"marks {''.join(sorted(set(re.findall('[^A-Za-z0-9]', span))))}"]
    if len(span) <= 40 and "a" not in kinds:
        own.append(f"groups {groups}")
    return sorted({*own, *(f"before {word}" for word in before), *(f"after {word}" for word in after)})


def vote_signs(pattern: str) -> list[str]:
    """The votes of a pattern as features; abstentions are none."""
    return [f"{labeler} {sign}" for labeler, sign in zip(LABELERS, pattern[1:]) if sign != "0"]


@dataclass
class SpanClassifier:
    """Logistic model over the kind of a candidate, its clues and its labelers' votes."""

    weights: dict[str, float]
    accuracy: dict[str, float]

    def chance(self, pattern: str, seen: list[str]) -> float:
        names = ("", f"kind {pattern[0]}", *vote_signs(pattern), *seen)
        return 1 / (1 + math.exp(-sum(self.weights.get(name, 0.0) for name in names)))


def fit_logistic(examples: list[list[str]], goal: np.ndarray, share: np.ndarray, penalty: float = 1e-3, steps: int = 500) -> dict[str, float]:
    """Weights of a logistic model over present features, by accelerated gradient steps.

    ``goal`` holds chances, not classes; ``share`` is the part of each example in the loss.
    """
    names = sorted(set().union(*examples))
    number = {name: k for k, name in enumerate(names)}
    column = np.array([number[name] for example in examples for name in example])
    row = np.repeat(np.arange(len(examples)), [len(example) for example in examples])
    rate = 1 / (max(map(len, examples)) / 4 + penalty)
    weights = ahead = np.zeros(len(names))
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.bincount(row, ahead[column], len(examples))))
        slope = np.bincount(column, (share * (chance - goal))[row], len(names)) + penalty * ahead
        last, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return dict(zip(names, weights.tolist()))


def train_span_classifier(docs: DataFrame, examples_per_pattern: int = 200) -> SpanClassifier:
    """Learn from all candidates in all documents.

    Reliabilities are estimated from the counts of all vote patterns; there are at most a few
    thousand, whatever the size of the corpus.  The classifier then learns the estimated chances from about
    ``examples_per_pattern`` candidates of each pattern, those of equal texts counted once.  Each example counts twice, with its votes and
    without them, so that the clues alone can judge a candidate on which no labeler has an opinion.
    """
    prepare_session(docs.sparkSession)
    kind = pa.list_(pa.struct([("pattern", pa.string()), ("clues", pa.list_(pa.string()))]))

    @F.arrow_udf("array<struct<pattern: string, clues: array<string>>>")
    def judged(texts: pa.Array) -> pa.Array:
        found = []
        for t in texts.to_pylist():
            spans = candidates(t, strict_spans(t)) if t else ()
            found.append([{"pattern": votes(t, *c), "clues": clues(t, c[0], c[2])} for c in spans])
        return pa.array(found, kind)

    rows = docs.select(F.xxhash64("text").alias("of"), F.posexplode(judged("text")).alias("at", "c")).select("of", "at", "c.*").checkpoint()
    counts = {pattern: n for pattern, n in sorted(map(tuple, rows.groupBy("pattern").count().collect()))}
    if not counts:
        return SpanClassifier({}, {})
    chances, accuracy = estimate_reliability(list(counts), np.array(list(counts.values()), float))
    goals = dict(zip(counts, chances.tolist()))
    drawn = docs.sparkSession.createDataFrame([(p, examples_per_pattern / n) for p, n in counts.items()], "pattern string, part double")
    place = F.pmod(F.xxhash64("of", "at"), F.lit(1 << 40)) / (1 << 40)
    sample = rows.join(F.broadcast(drawn), "pattern").where(place < F.col("part")).drop("part").distinct()
    sample = sorted((r.pattern, r.clues) for r in sample.collect())
    seen, held = Counter(p for p, _ in sample), Counter(clue for _, found in sample for clue in found)
    examples, goal, share = [], [], []
    # A pattern found mostly in copies of one text may have none in the sample; its votes still count.
    for pattern, found in sample + [(p, []) for p in counts if p not in seen]:
        base = ["", f"kind {pattern[0]}", *(clue for clue in found if held[clue] > 2)]
        examples += [base + vote_signs(pattern), base]
        goal += 2 * [goals[pattern]]
        share += 2 * [math.sqrt(counts[pattern]) / max(seen[pattern], 1)]
    weights = fit_logistic(examples, np.array(goal), np.array(share) / sum(share))
    return SpanClassifier(weights, dict(zip(LABELERS, accuracy.tolist())))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, least_chance: float = 0.5) -> DataFrame:
    """(doc_id, spans) with spans as array<struct(kind, start, stop, strict)>.

    Offsets count code points, the end excluded; spans are ordered by start, then kind.  Strict
    matches always stay; a candidate needs ``least_chance`` from the classifier.  Null and empty
    texts have no spans; repeated rows give repeated rows; other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("strict", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: string, start: int, stop: int, strict: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            strict = strict_spans(text) if text else []
            more = [c for c in candidates(text, strict) if classifier.chance(votes(text, *c), clues(text, c[0], c[2])) >= least_chance] if text else []
            both = sorted([(*s, True) for s in strict] + [(*c, False) for c in more])
            found.append([{"kind": KINDS[k], "start": a, "stop": b, "strict": base} for a, k, b, base in both])
        return pa.array(found, kind)

    return docs.select("doc_id", spans("text").alias("spans"))
