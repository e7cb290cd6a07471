"""Personal data in texts: patterns propose spans, checksums confirm them.

Every kind has a pattern and a test. E-mail and IP addresses, payment cards
(Luhn) and international phone numbers are reported whenever their test
holds, and so are bank account numbers (IBAN, mod 97) of the length that their
country has. Where a country has no known length, nearby words must speak for
an account. Everything is built from Spark's own expressions.

The matches of a pattern and the gaps between them add up to the text, so
span positions are running sums of their lengths, in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
CONTEXT = 40
KEPT_FROM = 0.7
UNSURE = 0.5
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN_COUNTRIES = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _email(value: Column) -> Column:
    return F.lit(True)


def _ip(value: Column) -> Column:
    plain = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(plain, lambda p: (F.length(p) < 4) & (F.lpad(p, 3, "0") <= "255"))


def _luhn(digits: Column) -> Column:
    """Whether the digits have a valid Luhn check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def _iban(value: Column) -> Column:
    """Whether letters and digits, the first four moved to the end, leave 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    number = F.transform(moved, lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int")))
    rest = F.aggregate(number, F.lit(0), lambda r, n: (r * F.when(n > 9, 100).otherwise(10) + n) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """How one kind of data is found; `weight` is its score before context counts.

    Values that match `unsure` start at a score that only context lifts over
    the threshold. A pattern that looks `ahead` has the value in its first group
    and takes one character, so a failed value hides none that starts in it.
    """

    name: str
    pattern: str
    test: object
    weight: float
    context: str
    needs: str
    unsure: str = ""
    ahead: bool = False


# Repetitions are possessive and matches start where a run of their characters
# starts, so long runs cost linear time and no stack.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _email, 1.0,
         "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip, 0.8, "ip|host|server|address", "."),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++", _card, 0.9, "card|carte|visa|pay", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.8, "phone|tel|call|mobile|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=((?:{IBAN}|(?!{IBAN_COUNTRIES})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])))[A-Z]",
         _iban, 0.7, "iban|account|konto|compte|cuenta|bank", "", unsure=f"^(?!{IBAN_COUNTRIES})", ahead=True),
)
SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"
BASE = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind as structs, in order of their start."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead)))
    gaps = F.split(text, kind.pattern, -1)
    taken = lambda value: F.lit(1) if kind.ahead else F.length(value)
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.transform(gaps, F.length).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + F.when(m["value"].isNull(), 0).otherwise(taken(m["value"]))).alias("at"),
            F.when(m["value"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(F.struct(
                (s["at"] + m["gap"]).alias("start"),
                (s["at"] + m["gap"] + F.length(m["value"])).alias("end"), m["value"].alias("value"))))).alias("spans")),
        lambda s: s["spans"])
    confirmed = F.filter(placed, lambda s: F.coalesce(kind.test(s["value"]), F.lit(False)))

    def scored(s: Column) -> Column:
        near = F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))))
        weight = F.when(s["value"].rlike(kind.unsure), UNSURE).otherwise(kind.weight) if kind.unsure else F.lit(kind.weight)
        score = weight + F.when(near.rlike(kind.context), 0.2).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        s["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

    kept = F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= KEPT_FROM)
    if not kind.ahead:
        return kept
    return F.aggregate(kept, F.array().cast(SPANS), lambda done, s: F.when(
        F.try_element_at(done, F.lit(-1))["end"] > s["start"], done).otherwise(F.concat(done, F.array(s))))


def find_personal_data(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add `spans`: array of (kind, start, end, value, score), by kind, then start.

    Positions count code points from 0; `end` is exclusive. Spans of one kind
    don't overlap, those of different kinds may. A null or empty text has none. A
    former column `spans` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(SPANS)
    has_digit = whole.rlike("[0-9]")
    each = [F.when(F.contains(whole, F.lit("@")) if k.name == "email" else has_digit, _spans(whole, k)).otherwise(none)
            for k in KINDS]
    return texts.withColumn("spans", F.concat(*each))


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of `spans` in the text by its kind in angle brackets.

    Of overlapping spans the one that starts first is named, the longer one on
    a tie, and the characters of all are removed. A null text stays null.
    """
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    empty = F.array().cast("array<string>")
    rest = lambda start, end: F.substring(F.col(text), start + 1, end - start)
    built = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), empty.alias("parts")),
        lambda s, m: F.when(m["start"] < s["at"], F.struct(F.greatest(s["at"], m["end"]).alias("at"), s["parts"].alias("parts"))).otherwise(
            F.struct(m["end"].alias("at"), F.concat(s["parts"], F.array(
                rest(s["at"], m["start"]), F.concat(F.lit("<"), m["kind"], F.lit(">")))).alias("parts"))),
        lambda s: F.concat(F.array_join(s["parts"], ""), rest(s["at"], F.length(text))))
    return found.withColumn(text, F.when(F.size("spans") > 0, built).otherwise(F.col(text))).drop("spans")
