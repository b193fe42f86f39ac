r"""Personal data in texts: fixed patterns, and boosted trees that judge further candidates.

The patterns find e-mail and network addresses, card numbers and international phone numbers. Loose
generators propose more spans, which may overlap: spelled-out e-mail addresses, groups of digits,
hexadecimal network addresses and bank accounts. Gradient-boosted trees score each candidate by its
format and by the words around it. Each kind of candidate has its own threshold, calibrated on rows that
the trees have not seen; of overlapping candidates the best one stays. What overlaps a pattern's find is
not added.

The trees are trained on stretches of up to `TRAIN_TEXTS` texts, with made-up personal data and made-up
harmless numbers planted in them. Texts are scanned whole, however long, in time that grows with their
length. A null text is the empty text and holds nothing; repeated rows are scanned alike; an empty table
gives an empty result. Only `doc_id` and `text` are read for spans; redaction leaves other columns as they
are. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotline.llm.words import change_rows, map_texts, sampled_stretches
from plotline.session import read_table

PATTERNS = ("email", "ip", "card", "phone")
PROPOSED = ("address", "number", "network", "account")
KINDS = PATTERNS + PROPOSED
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole and only from their first on, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

AT = re.compile(r"@|[\s(\[{<](?:at|AT|At)[\s)\]}>]")
SPELLED_DOMAIN = re.compile(r"\s?[\w-]{1,63}(?:(?:\.|\s\.\s|\s?[(\[{<]?\s?(?:dot|DOT|Dot|punkt|punto|point)\s?[)\]}>]?\s?)[\w-]{2,24}){1,4}")
SPELLED_LOCAL = re.compile(r"[\w.%+-]+\s?\Z")
DIGIT_GROUPS = (re.compile(r"[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}"), re.compile(r"[0-9](?:[().\-/]{0,2}[0-9]){6,}"))
HEX_GROUPS = re.compile(r"[0-9A-Fa-f:-]{11,}")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
MOST_DIGITS = 24

# Words before a candidate, in English, German, French and Spanish.
PRIVATE_WORDS = ("call", "tel", "telephone", "phone", "mobile", "cell", "fax", "whatsapp", "contact", "email", "mail", "write", "reach",
                 "ssn", "passport", "iban", "account", "card", "telefon", "handy", "konto", "ausweis", "téléphone", "portable",
                 "compte", "carte", "teléfono", "móvil", "cuenta", "tarjeta", "correo")
PUBLIC_WORDS = ("order", "invoice", "item", "page", "version", "total", "isbn", "issn", "date", "price", "part", "build", "ticket",
                "serial", "model", "chapter", "rechnung", "seite", "preis", "datum", "facture", "prix", "pedido", "precio", "página")
WORD = re.compile(r"[^\W\d_]+")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}")
BEFORE, AFTER = 40, 12

TRAIN_TEXTS = 3000
ROUNDS, DEPTH, RATE, BINS = 60, 3, 0.3, 24
# The share of personal data among the candidates above a threshold, on rows kept back from training.
PRECISION = 0.98


def luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def _small(digits: str) -> bool:
    """Whether a number, perhaps with leading zeros, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data, overlapping ones included."""
    found = []
    for m in AT.finditer(text):
        domain = SPELLED_DOMAIN.match(text, m.end())
        local = SPELLED_LOCAL.search(text[max(m.start() - 64, 0):m.start()]) if domain else None
        if local:
            found.append((m.start() - len(local[0]), 4, domain.end()))
    for pattern in DIGIT_GROUPS:
        found += [(m.start(), 5, m.end()) for m in pattern.finditer(text) if m.end() - m.start() <= 3 * MOST_DIGITS]
    found += [(m.start(), 6, m.end()) for m in HEX_GROUPS.finditer(text) if m.end() - m.start() <= 39 and max(m[0].count(":"), m[0].count("-")) >= 3]
    found += [(m.start(), 7, m.end()) for m in ACCOUNT.finditer(text)]
    return sorted(set(found))


def _valid_account(value: str) -> bool:
    """The check digits of international bank account numbers."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def traits(text: str, span: Span) -> list[float]:
    """Format and surroundings of a candidate, as numbers."""
    start, kind, end = span
    value = text[start:end]
    digits = NOT_DIGIT.sub("", value)
    groups = [len(g) for g in NOT_DIGIT.split(value) if g] or [0]
    before = WORD.findall(text[max(start - BEFORE, 0):start].lower())
    left, right = text[start - 1:start], text[end:end + 1]
    nearest = next((i for i, w in enumerate(reversed(before)) if w in PRIVATE_WORDS), 9)
    public = next((i for i, w in enumerate(reversed(before)) if w in PUBLIC_WORDS), 9)
    return [kind, len(value), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1],
            len(set(digits)), luhn(digits) if digits else 0, value[:1] == "+", digits[:1] == "0", "(" in value, value.count("-"), value.count("."),
            value.count("/"), value.count(" "), value.count(":"), sum(c.isalpha() for c in value), bool(DATE.search(value)),
            _valid_account(value) if kind == 7 else 0, "dot" in value.lower() or "@" in value, bool(re.search(r"[(\[{<]", value)),
            nearest, public, left.isalnum(), right.isalnum(), left in tuple("$€£#/.,-_"), right in tuple("%€$/.-_:"),
            text[end:end + AFTER].lstrip().startswith(("€", "$", "eur", "usd", "kg", "km"))]


@dataclass
class Trees:
    """Complete binary trees of equal depth, whose values are added."""

    features: np.ndarray  # (tree, inner node)
    cuts: np.ndarray
    values: np.ndarray  # (tree, leaf)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the rows."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows))[:, None], self.features[trees, node]] > self.cuts[trees, node])
        return 1 / (1 + np.exp(-self.values[trees, node - 2 ** DEPTH + 1].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for the labels; each one follows the gradient of the log loss."""
    n, width = rows.shape
    cuts = np.full((width, BINS), np.inf)
    for i in range(width):
        values = np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS), method="lower"))[:-1]
        cuts[i, :len(values)] = values
    binned = np.stack([np.searchsorted(cuts[i], rows[:, i], "left") for i in range(width)], axis=1)
    cells = binned + np.arange(width) * (BINS + 1)
    score = np.zeros(n)
    shape = (ROUNDS, 2 ** DEPTH - 1)
    trees = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((ROUNDS, 2 ** DEPTH)))
    for t in range(ROUNDS):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * width * (BINS + 1) + cells).ravel()
            sums = [np.bincount(place, np.repeat(x, width), count * width * (BINS + 1)).reshape(count, width, -1) for x in (slope, bend)]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            total = [s.sum(axis=2, keepdims=True) for s in sums]
            gain = left[0] ** 2 / (left[1] + 1) + (total[0] - left[0]) ** 2 / (total[1] - left[1] + 1)
            best = gain.reshape(count, -1).argmax(axis=1)
            trees.features[t, first:first + count], cut = np.divmod(best, BINS)
            trees.cuts[t, first:first + count] = cuts[trees.features[t, first:first + count], cut]
            node = 2 * node + 1 + (rows[np.arange(n), trees.features[t, node]] > trees.cuts[t, node])
        leaf = node - 2 ** DEPTH + 1
        trees.values[t] = RATE * np.bincount(leaf, slope, 2 ** DEPTH) / (np.bincount(leaf, bend, 2 ** DEPTH) + 1)
        score += trees.values[t, leaf]
    return trees


@dataclass
class Detector:
    trees: Trees
    thresholds: np.ndarray  # by kind

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Personal data of each text, in order."""
        found = [pattern_spans(text) for text in texts]
        proposed = [(i, span) for i, text in enumerate(texts) for span in candidates(text)]
        if not proposed:
            return found
        scores = self.trees(np.array([traits(texts[i], span) for i, span in proposed], np.float64))
        chosen = [(-score, i, span) for score, (i, span) in zip(scores.tolist(), proposed) if score >= self.thresholds[span[1]]]
        taken = [bytearray() for _ in texts]
        for _, i, (start, kind, end) in sorted(chosen):
            if not taken[i]:
                taken[i] = bytearray(len(texts[i]))
                for a, _, b in found[i]:
                    taken[i][a:b] = b"x" * (b - a)
            if not any(taken[i][start:end]):
                taken[i][start:end] = b"x" * (end - start)
                found[i].append((start, kind, end))
        return [sorted(spans) for spans in found]


def _planted(rng: np.random.Generator) -> tuple[str, str, bool]:
    """Made-up words before a value, the made-up value, and whether it is personal."""
    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def pick(*values: str) -> str:
        return str(values[int(rng.integers(len(values)))])
    name = pick("anna", "j.doe", "maria_k", "tom77", "li.wei", "office")
    host = pick("example", "mail", "post-box", "web7")
    end = pick("com", "org", "net", "de", "fr", "es")
    account = pick("DE", "FR", "ES") + "{:02}" + digits(18)
    value = account.replace("{:02}", "00")
    check = 98 - int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97
    private = [
        f"{name} (at) {host} (dot) {end}", f"{name}[at]{host}[dot]{end}", f"{name} at {host} dot {end}", f"{name} @ {host} . {end}",
        f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(7)}", f"0{digits(3)}/{digits(6)}",
        f"0{digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}", f"00{digits(2)} {digits(3)} {digits(6)}", f"{digits(3)}-{digits(2)}-{digits(4)}",
        ":".join(f"{x:04x}" for x in rng.integers(0, 65536, 8)), ":".join(f"{x:02x}" for x in rng.integers(0, 256, 6)), account.format(check)]
    public = [
        digits(int(rng.integers(7, 20))), f"20{digits(2)}-{digits(2)}-{digits(2)}", f"20{digits(2)}-{digits(2)}-{digits(2)} {digits(2)}", f"{digits(3)}.{digits(3)}.{digits(3)}",
        f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", f"{digits(4)}-{digits(4)}", f"{digits(2)}:{digits(2)}:{digits(2)}:{digits(2)}", f"{digits(1)}.{digits(2)}.{digits(5)}",
        f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}", f"see it at {host}.{end}", "was at the.end of", f"{digits(8)}-{digits(4)}-{digits(4)}-{digits(4)}", account.format((check + 7) % 97)]
    personal = bool(rng.random() < 0.5)
    words = PRIVATE_WORDS if personal else PUBLIC_WORDS
    before = pick(*words) + pick(" ", ": ", " no. ") if rng.random() < 0.7 else ""
    return before, pick(*(private if personal else public)), personal


def training_rows(stretches: list[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Traits and labels of the candidates in `stretches`, each with one planted value."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    for stretch in stretches:
        before, value, personal = _planted(rng)
        at = stretch.find(" ", int(rng.integers(0, max(len(stretch), 1)))) + 1
        text = f"{stretch[:at]}{before}{value} {stretch[at:]}"
        start, end = at + len(before), at + len(before) + len(value)
        known = pattern_spans(text)
        for a, kind, b in candidates(text):
            if a < end and start < b:
                # a candidate that misses a part of the value or takes in much else is no good find
                label = personal and abs(a - start) + abs(b - end) <= 2
            else:
                label = any((x, y) == (a, b) for x, _, y in known)
            rows.append(traits(text, (a, kind, b)))
            labels.append(label)
    return np.array(rows, np.float64), np.array(labels, np.float64)


def fit(stretches: list[str], seed: int = 1) -> Detector:
    """Train the trees on four fifths of `stretches` and calibrate the thresholds on the rest."""
    stretches = (stretches or [""]) * max(1, 2000 // max(len(stretches), 1))
    trees = fit_trees(*training_rows([s for i, s in enumerate(stretches) if i % 5], seed))
    rows, labels = training_rows(stretches[::5] * 3, seed + 1)
    scores, thresholds = trees(rows), np.full(len(KINDS), np.inf)
    for kind in range(len(PATTERNS), len(KINDS)):
        own = np.flatnonzero(rows[:, 0] == kind)
        own = own[np.argsort(-scores[own], kind="stable")]
        right = np.cumsum(labels[own]) / np.arange(1, len(own) + 1)
        good = np.flatnonzero(right >= PRECISION)
        if len(good):
            thresholds[kind] = scores[own[good[-1]]]
    return Detector(trees, np.maximum(thresholds, 0.5))


def train_detector(docs: DataFrame, most: int = TRAIN_TEXTS) -> Detector:
    return fit(sampled_stretches(docs, most, 300))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch["text"].to_pylist()]


def personal_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """doc_id and its personal data as (kind, start, end), in order, for every row of `docs`."""
    def make(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "found": pa.array(
            [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans] for spans in detector.spans(_texts(batch))],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}
    return map_texts(docs.select("doc_id", "text"), make, "doc_id long, found array<struct<kind:string,start:bigint,end:bigint>>")


def redacted(text: str, spans: list[Span]) -> str:
    """`text` with the kind of each span in its place; spans that overlap give the first one's."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """`docs` with personal data replaced in `text`; null texts stay null."""
    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x if x is None else redacted(x, spans) for x, spans in zip(batch["text"].to_pylist(), detector.spans(_texts(batch)))]
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return change_rows(docs, clean)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of the patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_spans(docs, train_detector(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x.kind.isin(*PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
