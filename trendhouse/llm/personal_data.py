"""Find personal data in texts: strict formats always, looser ones where format and context speak for it.

Strict formats (email and IP addresses, card numbers with a valid check digit,
international phone numbers) need no judgement. Beyond these, generators
propose every span that might be a local phone number, a national id, an
account number, an IPv6 address or a written-out email address; their spans
may overlap. Boosted trees weigh each by its format and the words around it.
They are trained on made-up sentences, whose number is fixed, so that a text is
judged alike in any corpus. Of the spans above the threshold, the likeliest is
taken first, and what overlaps it is dropped.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from trendhouse.llm import boosted_trees

BASE_KINDS = ("email", "ip", "card", "phone")
# Made-up sentences to train on, and the calibrated probability from which a span counts.
EXAMPLES = 6_000
MIN_PROBABILITY = 0.9
# Characters on either side of a span that count as its context.
CONTEXT = 48

# A digit run cannot match from its middle if it does not match from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _left_end(text: str, at: int, floor: int) -> int:
    """Where the run of local-part characters before `at` begins, at `floor` at the earliest."""
    while at > floor and text[at - 1] in _LOCAL_PART:
        at -= 1
    return at


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of strict formats, by start and then in the order of BASE_KINDS."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text):
        start = _left_end(text, match.start(), end)
        if start < match.start():
            end = match.end()
            found.append((start, end, "email"))
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text)
              if 12 <= len(number := _digits(m.group())) <= 19 and passes_luhn(number)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda span: (span[0], BASE_KINDS.index(span[2])))


ADDED_KINDS = ("local_phone", "national_id", "account", "ipv6", "written_email")
_AT = r"(?:\x20at\x20|\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?)"
_DOT = r"(?:\.|\x20dot\x20|\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?)"
_WRITTEN = re.compile(_AT + r"[A-Za-z0-9-]+(?:" + _DOT + r"[A-Za-z0-9-]+)+", re.IGNORECASE)
_NUMBER = re.compile(r"(?<![0-9])\(?[0-9]+(?:[\x20().\x2F-]{1,3}[0-9]+)*")
_GROUP = re.compile(r"\(?[0-9]+")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IPV6 = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
# Groups of digits that one proposed number may have.
_MOST_GROUPS = 6


def proposed_spans(text: str) -> list[tuple[int, int, str]]:
    """Every span that might be personal data in a loose format; they may overlap."""
    found = []
    for match in _WRITTEN.finditer(text):
        start = _left_end(text, match.start(), 0)
        if start < match.start():
            found.append((start, match.end(), "written_email"))
    for match in _NUMBER.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *match.span())]
        for i, (start, _) in enumerate(groups):
            n = 0
            for _, end in groups[i:i + _MOST_GROUPS]:
                n = len(_digits(text[start:end])) if end - start < 40 else 99
                if n > 13:
                    break
                if n >= 7:
                    found.append((start, end, "local_phone"))
                if 8 <= n <= 12:
                    found.append((start, end, "national_id"))
    found += [(*m.span(), "account") for m in _ACCOUNT.finditer(text)]
    found += [(*m.span(), "ipv6") for m in _IPV6.finditer(text)]
    return found


# Words near a span that speak for or against each kind, in English, Spanish, French and German.
CUES = {
    "phone": ("call", "phone", "tel", "mobile", "cell", "fax", "dial", "whatsapp", "sms", "llama", "móvil", "appelez", "portable", "anruf",
              "handy", "rufen"),
    "identity": ("ssn", "social security", "national id", "passport", "tax id", "dni", "pasaporte", "sécurité sociale", "passeport",
                 "steuer", "ausweis", "identity"),
    "bank": ("iban", "account", "bank", "transfer", "cuenta", "compte", "konto", "virement", "überweis"),
    "mail": ("mail", "write to", "contact", "reach", "correo", "contacto", "écrivez", "schreib", "kontakt"),
    "network": ("address", "server", "host", "client", "login", "ping", "dirección", "adresse"),
    "person": ("my", "me", "his", "her", "their", "mi", "su", "mon", "ma", "son", "mein", "ihr", "sein"),
    "goods": ("order", "invoice", "ticket", "item", "model", "serial", "part", "tracking", "ref", "isbn", "sku", "pedido", "factura",
              "commande", "facture", "bestell", "rechnung", "artikel"),
    "measure": ("version", "page", "pages", "year", "population", "total", "price", "cost", "score", "build", "release", "página",
                "precio", "prix", "seite", "preis", "sold", "visitors", "between", "from"),
}
_CUES = [re.compile(r"(?<!\w)(?:" + "|".join(words) + r")", re.IGNORECASE) for words in CUES.values()]


def features(text: str, span: tuple[int, int, str]) -> list[float]:
    """Numbers that describe a span's format and context."""
    start, end, kind = span
    inside, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT // 2]
    groups = [len(g) for g in re.findall("[0-9]+", inside)] or [0]
    digits = _digits(inside)
    packed = inside.replace(" ", "")
    # An account number is valid if its letters as numbers, country last, leave 1 when divided by 97.
    valid = kind == "account" and int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1
    last_cue = [max((m.end() for m in cue.finditer(before)), default=-1) for cue in _CUES]
    return [
        *(kind == k for k in ADDED_KINDS), len(inside), len(digits), len(groups), groups[0], groups[-1], max(groups),
        min(groups), *(inside.count(c) for c in " -./()[:"), inside[0] == "(", digits[:1] == "0", digits[:2] in ("19", "20"), valid,
        before[-1:].isalnum(), before[-1:] in tuple("$€£#.,-/+:"), bool(re.match(r"[\x20]?[%€$£°]|[.,/:-]?\w", after)),
        bool(re.search(r"[0-9][\x20().\x2F-]{1,3}$", before)), bool(re.match(r"[\x20().\x2F-]{1,3}[0-9]", after)),
        # how near the last cue of each sort is
        *(len(before) - at if at >= 0 else 2 * CONTEXT for at in last_cue), *(bool(cue.search(after)) for cue in _CUES),
    ]


# Sentences to train on. All names and numbers filled in are made up.
_PRIVATE = {
    "local_phone": ("Call me on {}.", "My phone number is {}", "Tel: {}", "tel. {} (evenings)", "You can reach Ana at {} after six.", "mobile {}",
                    "Fax {}", "Send a text or call {} today!", "Llama al {} por la tarde.", "Appelez le {} demain.", "Handy: {}",
                    "Rufen Sie {} an.", "Her cell is {}, his is different."),
    "national_id": ("My SSN is {}.", "social security number: {}", "Passport {} was issued last year.", "tax id {}", "DNI {}",
                    "Her national id is {} and she", "Ausweis Nr. {}", "numéro de sécurité sociale {}"),
    "account": ("IBAN {}", "Please transfer it to {}.", "My account: {}", "Konto {} bei der Bank", "cuenta {}", "{} is where the money goes."),
    "ipv6": ("Login from {} at noon.", "client {} connected", "her address was {}", "The host {} answered.", "server {}"),
    "written_email": ("Write to {}.", "mail me: {}", "Contact {} for details", "correo {}", "You reach me under {}", "{} is my mail", "Kontakt: {}"),
}
_HARMLESS = (
    "Order {} has left the house.", "invoice no. {}", "Ticket {} is closed.", "ISBN {}", "The total was {} last year.", "serial {}",
    "Version {} fixes it.", "pages {}", "It cost {} in all.", "Between {} people came.", "tracking {}", "Score: {}", "pedido {}", "Rechnung {}",
    "In {} the town grew.", "The sum {} is odd.", "{} visitors came.", "model {}", "build {}", "The numbers {} follow each other.", "{}", "word {} word",
    "Call us about order {}.", "My ticket is {}.", "The winning row was {} and nobody had it.",
)


def _made_number(made: random.Random, shapes: tuple[str, ...]) -> str:
    return "".join(str(made.randrange(10)) if c == "9" else c for c in made.choice(shapes))


def _made_account(made: random.Random) -> str:
    country, rest = made.choice(("DE", "ES", "FR", "GB", "NL")), _made_number(made, ("999999999999999999", "99999999999999", "9999999999999999"))
    check = 98 - int("".join(str(int(c, 36)) for c in rest + country) + "00") % 97
    packed = f"{country}{check:02}{rest}"
    return packed if made.random() < 0.4 else " ".join(packed[i:i + 4] for i in range(0, len(packed), 4))


def _made_private(made: random.Random, kind: str) -> str:
    if kind == "local_phone":
        return _made_number(made, ("999-999-9999", "(999) 999-9999", "999 999 9999", "0999 999999", "09 99 99 99 99", "999 99 99 99", "999-9999",
                                   "0999/9999999", "999.999.9999", "09999999999", "9999999999"))
    if kind == "national_id":
        return _made_number(made, ("999-99-9999", "999 99 9999", "99999999", "999999999", "99 999 999", "99-9999999"))
    if kind == "account":
        return _made_account(made)
    if kind == "ipv6":
        groups = [f"{made.randrange(1, 65536):x}" for _ in range(8)]
        return ":".join(groups) if made.random() < 0.6 else ":".join(groups[:made.randrange(1, 5)]) + "::" + groups[-1]
    name, host = (made.choice(("ana", "j.smith", "kim42", "otto_b", "info", "marie", "li.wei")), made.choice(("example", "mail", "post-box", "uni")))
    at, dot = made.choice(((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")))
    return name + at + host + dot + made.choice(("com", "org", "net", "de"))


def _made_harmless(made: random.Random) -> str:
    if made.random() < 0.15:
        return made.choice(("look at example.com", "lunch at noon.then home", "sold at auction.The rest", "stay at home.It rains", "12:30:45", "01:02:03",
                            "1:2:3", "a::b", "AB12 CDEF GHIJ KLMN", "XY99 0000 1111 2222"))
    return _made_number(made, ("2019-99-99", "20.19.2019", "19/09/2019", "9999999", "99999999", "999999999", "9999999999", "999-9999", "999 999 999",
                               "9.99.999.9999", "1999-2009", "978-9-99-999999-9", "99999-99999", "9999 9999 9999", "9 99 999 9999", "999999999999",
                               "999-999-999", "2019 2019", "99 99 99 99", "9,999 9999999", "999.999.999"))


def made_sentences(n: int, seed: int = 7) -> Iterator[tuple[str, tuple[int, int, str] | None]]:
    """Sentences with one span of personal data, or none."""
    made = random.Random(seed)
    for _ in range(n):
        lead = made.choice(("", "", "Well. ", "As I said, ", "We met in May. ", "The rest is fine; "))
        if made.random() < 0.5:
            kind = made.choice(ADDED_KINDS[:2] * 2 + ADDED_KINDS)
            value, frame = _made_private(made, kind), lead + made.choice(_PRIVATE[kind])
            start = frame.index("{}")
            yield frame.replace("{}", value), (start, start + len(value), kind)
        else:
            yield lead + made.choice(_HARMLESS).replace("{}", _made_harmless(made)), None


@lru_cache(maxsize=1)
def trained_model() -> boosted_trees.BoostedTrees:
    """Trees that tell personal data from other proposed spans, fitted to made-up sentences."""
    rows, labels = [], []
    for text, private in made_sentences(EXAMPLES):
        for span in proposed_spans(text):
            rows.append(features(text, span))
            labels.append(span == private)
    return boosted_trees.fit(np.array(rows, dtype=float), np.array(labels))


@dataclass(frozen=True)
class Span:
    start: int
    end: int
    kind: str
    probability: float


def _beside(base: list[tuple[int, int, str]], proposed: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """The proposed spans that stand clear of all `base` spans or hold them whole."""
    starts, ends = [start for start, _, _ in base], [0, *accumulate((end for _, end, _ in base), max)]
    for start, end, kind in proposed:
        if ends[bisect_left(starts, start)] <= start and ends[bisect_right(starts, start)] < end and ends[bisect_left(starts, end)] <= end:
            yield start, end, kind


def _take(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Add a span to the sorted `taken` unless it overlaps one of them."""
    place = bisect_left(taken, (start, end))
    if place and taken[place - 1][1] > start or place < len(taken) and taken[place][0] < end:
        return False
    insort(taken, (start, end))
    return True


def all_spans(texts: list[str], model: boosted_trees.BoostedTrees, min_probability: float = MIN_PROBABILITY) -> list[list[Span]]:
    """The spans of each text by start; those of strict formats stay even where they overlap each other."""
    base = [base_spans(text) for text in texts]
    proposed, rows = [], []
    for number, text in enumerate(texts):
        for span in _beside(base[number], proposed_spans(text)):
            proposed.append((number, span))
            rows.append(features(text, span))
    found = [[Span(*span, 1.0) for span in spans] for spans in base]
    if rows:
        probability = model.probability(np.array(rows, dtype=float))
        taken: dict[int, list[tuple[int, int]]] = {}
        likely = np.flatnonzero(probability >= min_probability).tolist()
        for i in sorted(likely, key=lambda i: (-probability[i], proposed[i][1][0] - proposed[i][1][1])):  # of equal ones, the longest first
            number, (start, end, kind) = proposed[i]
            if _take(taken.setdefault(number, []), start, end):
                found[number].append(Span(start, end, kind, float(probability[i])))
    kinds = BASE_KINDS + ADDED_KINDS
    return [sorted(spans, key=lambda s: (s.start, kinds.index(s.kind))) for spans in found]


SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("kind", StringType()).add("probability", DoubleType()))


def find_personal_data(docs: DataFrame, text_col: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Search every whole text of `docs`.

    Returns `row` (the input row as a struct, so that no names clash) and
    spans: structs of start, end (in characters, end exclusive), kind and
    probability, by start. A null or empty text has no spans. Repeated rows
    give repeated results, and an empty table gives none.
    """
    model = trained_model()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("probability", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[vars(s) for s in found] for found in all_spans(batch["text"].to_pylist(), model, min_probability)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(spans, kind)], ["row", "spans"])

    return rows.mapInArrow(search, StructType([rows.schema["row"]]).add("spans", SPANS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each strict format it holds, and where all of it is."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
