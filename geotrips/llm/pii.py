"""Personal data in texts, found and masked with Spark's own expressions.

A pattern proposes spans, a checksum or range test confirms them, and words close by
adjust each span's score. Four kinds (e-mail address, IPv4 address, payment card,
international phone number) count on their form and check alone. Three more (IBAN,
national phone number, social security number) are kept only at a score of at least
``MIN_SCORE``; for the latter two this takes a context word close by.

Patterns match only from the start of a run of their characters and never give characters
back (they test what precedes a run after its first character, which is much faster), so time stays linear in the length of a text. Positions follow from the lengths of
the pieces between matches, which ``split`` gives for the same pattern.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
#: Characters before and after a span that are searched for context words.
CONTEXT_CHARS = 40
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the up to 19 digits in ``value`` pass the Luhn check."""
    digits = F.lpad(_digits(value), 19, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(19)),
        F.lit(0),
        lambda s, i: s + F.substring(F.when(i % 2 == 1, digits).otherwise(doubled), i, F.lit(1)).cast("int"),
    )
    return total % 10 == 0


def iban_valid(value: Column) -> Column:
    """Whether an account number passes mod-97 with its first four characters moved to the end."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return (
        F.aggregate(
            F.split(turned, ""),
            F.lit(0),
            lambda rest, c: F.when(c == "", rest)
            .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
            .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
        )
        == 1
    )


def _octets_valid(value: Column) -> Column:
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _phone_valid(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


#: Characters in an IBAN, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_rest() -> str:
    """What follows the check digits: as many characters as the country has, in groups of four."""
    forms = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(f"(?<=(?:{countries.replace(' ', '|')})[0-9][0-9])(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return f"(?:{'|'.join(forms)})"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    #: A character in every match; texts without it are not searched.
    mark: str = ""

    def hits(self, text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0))
        return F.when(text.contains(self.mark), found) if self.mark else found


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.7, "mail|contact|write", "@",
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _octets_valid, 0.6, r"\bip\b|address|host|server|login",
    ),
    Kind(
        "card",
        r"[0-9](?<![0-9].)(?<![0-9][ -].)(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        luhn_valid, 0.7, "card|visa|credit|debit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _phone_valid, 0.7, r"phone|\btel|call|fax|mobile", "+",
    ),
    Kind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}" + _iban_rest() + "(?![A-Za-z0-9])",
        iban_valid, 0.7, r"iban|account|\bbank|konto",
    ),
    Kind(
        "national_phone",
        r"[0-9(](?<![0-9+].)(?<!\+[0-9]{1,3}[ .-]{0,2}.)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])",
        lambda v: F.lit(True), 0.3, r"phone|\btel|call|fax|mobile",
    ),
    Kind(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"social security|\bssn\b|taxpayer",
    ),
)
#: Kinds that need no context.
BASE_KINDS = ("email", "ip", "card", "phone")


def _running_totals(values: Column) -> Column:
    """Inclusive running totals of a non-empty array of longs.

    Totals run within blocks, then over the blocks, so that the copies of growing arrays stay short.
    """

    def totals(part: Column) -> Column:
        zero = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("seen"))
        return F.aggregate(
            part,
            zero,
            lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.concat(s["seen"], F.array(s["sum"] + v)).alias("seen")),
            lambda s: s["seen"],
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
        lambda b: totals(F.slice(values, b * _BLOCK + 1, _BLOCK)),
    )
    ends = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
    return F.flatten(
        F.zip_with(blocks, ends, lambda block, end: F.transform(block, lambda v: v + end - F.element_at(block, -1)))
    )


def _score(kind: Kind, gaps: Column, i: Column) -> Column:
    """Score of the match between pieces ``i`` and ``i + 1``."""
    near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))
    return F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)


def _masked_piece(kind: Kind, hits: Column, gaps: Column) -> Callable[[Column, Column], Column]:
    """For ``transform`` over ``gaps``: each piece and the match after it, masked if confirmed."""

    def piece(gap: Column, i: Column) -> Column:
        hit = F.get(hits, i)
        confirmed = kind.valid(hit) & (_score(kind, gaps, i) >= MIN_SCORE)
        return F.concat(gap, F.when(hit.isNull(), "").when(confirmed, f"<{kind.name}>").otherwise(hit))

    return piece


def _spans(kind: Kind, hits: Column, gaps: Column, starts: Column) -> Column:
    """Confirmed spans of one kind as structs, in text order."""

    def span(hit: Column, i: Column) -> Column:
        start = F.get(starts, i)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + F.length(hit)).alias("end"),
            _score(kind, gaps, i).alias("score"),
            kind.valid(hit).alias("valid"),
        )

    kept = F.filter(F.transform(hits, span), lambda s: s["valid"] & (s["score"] >= MIN_SCORE))
    return F.transform(kept, lambda s: s.dropFields("valid"))


def find_personal_data(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key and ``spans``, an array of (kind, start, end, score).

    Spans are in the order of ``KINDS``, then of their start; start and end count code
    points, end exclusive. Spans of different kinds may overlap, those of one kind don't.
    Null and empty texts have no spans. Repeated rows and null keys stay as they are; other
    columns are not read.
    """
    names = [k.name for k in KINDS]
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.select("*", *(k.hits(F.col("text")).alias(f"{k.name}_hits") for k in KINDS))
    parts = found.select(
        "key",
        *(f"{n}_hits" for n in names),
        *(F.when(F.size(f"{k.name}_hits") > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_gaps") for k in KINDS),
    )

    def starts(name: str) -> Column:
        hits, gaps = F.col(f"{name}_hits"), F.col(f"{name}_gaps")
        steps = F.transform(hits, lambda _, i: (F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(hits, i - 1)), F.lit(0))).cast("long"))
        return F.when(gaps.isNotNull(), _running_totals(steps))

    placed = parts.select("*", *(starts(n).alias(f"{n}_starts") for n in names))
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    spans = [
        F.when(F.col(f"{k.name}_gaps").isNotNull(), _spans(k, F.col(f"{k.name}_hits"), F.col(f"{k.name}_gaps"), F.col(f"{k.name}_starts"))).otherwise(nothing)
        for k in KINDS
    ]
    return placed.select(F.col("key").alias(key), F.concat(*spans).alias("spans"))


def mask_personal_data(texts: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with each confirmed span replaced by its kind, such as ``<email>``.

    Kinds are masked one after the other, so a span inside one already masked is gone. A
    null text stays null.
    """
    for kind in KINDS:
        hits, gaps = f"__{kind.name}_hits", f"__{kind.name}_gaps"
        body = F.col(text)
        texts = texts.withColumn(hits, kind.hits(body))
        texts = texts.withColumn(gaps, F.when(F.size(hits) > 0, F.split(body, kind.pattern, -1)))

        masked = F.array_join(F.transform(F.col(gaps), _masked_piece(kind, F.col(hits), F.col(gaps))), "")
        texts = texts.withColumn(text, F.when(F.col(gaps).isNotNull(), masked).otherwise(body)).drop(hits, gaps)
    return texts


def span_digest(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined, of the given kinds or all."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of the base kinds, a digest of their spans, all spans as text, and their scores."""
    found = find_personal_data(texts, key, text)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        key,
        *map(count, BASE_KINDS),
        F.sha2(span_digest(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"),
        span_digest(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
