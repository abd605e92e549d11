"""Personal data in texts: patterns propose spans, check sums confirm them, words nearby adjust their score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table


class Kind(NamedTuple):
    """One kind of personal data.

    ``near`` are words that raise the score of a span when they stand beside it,
    ``against`` are words that lower it. Spans below ``least`` are dropped.
    """
    pattern: str
    score: float
    near: str
    against: str
    least: float = 0.0


# Possessive repeats and the conditions on what stands before keep every pattern linear on long
# texts; they find the same spans as the plain form, from the left and without overlap.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  0.8, "e-?mail|mail|contact|write|reply", "example|noreply"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
               0.5, "ip|address|host|server|login|client", "version|release|section|chapter"),
    "card": Kind(r"[0-9](?:[ -]?[0-9])++",
                 0.7, "card|credit|debit|visa|mastercard|amex|payment|pay", "order|isbn|tracking|serial|invoice"),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]",
                  0.7, "phone|tel|call|mobile|cell|fax|whatsapp", "order|invoice|score"),
    "iban": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
                 0.9, "iban|bank|account|transfer", "order|serial"),
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                0.3, "ssn|social|security|taxpayer", "part|order|serial", 0.5),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.2


def _proposals(text: Column, number: int, kind: Kind) -> Column:
    """The matches of one kind: number of the kind, order, characters since the match before, value, surroundings."""
    def hits(rest: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
            lambda value, i: F.struct(
                F.lit(number).alias("kind"), i.alias("at"), F.char_length(F.get(rest, i)).alias("gap"),
                value.alias("value"),
                F.concat(F.substring(F.get(rest, i), -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "),
                         F.substring(F.get(rest, i + 1), 1, CONTEXT_CHARS)).alias("context")))
    # Inside an array of one element, the text between the matches is split off only once.
    return F.get(F.transform(F.array(F.split(text, kind.pattern, -1)), hits), F.lit(0))


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a correct last digit by Luhn's rule."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (F.ascii(d) - 48) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def iban_valid(iban: Column) -> Column:
    """Whether an account number without blanks leaves 1 when divided by 97, its first four characters put last."""
    code = F.transform(F.split(F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4)), ""), F.ascii)
    rest = F.aggregate(code, F.lit(0), lambda r, c: F.when(c < 58, r * 10 + c - 48).otherwise(r * 100 + c - 55) % 97)
    return rest == 1


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    number = list(KINDS).index
    return (F.when(kind == number("ip"), F.forall(F.split(value, r"\."), lambda part: part.rlike(
                "^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$")))
            .when(kind == number("card"), F.when(F.length(digits).between(12, 19), luhn_valid(digits)))
            .when(kind == number("phone"), F.length(digits).between(9, 15))
            .when(kind == number("iban"), iban_valid(F.regexp_replace(value, " ", "")))
            .otherwise(True))


def _score(kind: Column, context: Column) -> Column:
    """The score of a span of this kind with these surroundings, or null if it is too low."""
    def beside(words: str) -> Column:
        return F.when(F.lower(context).rlike(rf"\b(?:{words})\b"), CONTEXT_WEIGHT).otherwise(0.0)

    score = F.lit(None)
    for number, k in enumerate(KINDS.values()):
        s = F.round(k.score + beside(k.near) - beside(k.against), 2)
        score = F.when(kind == number, F.when(s >= k.least, s)).otherwise(score)
    return score


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, the personal data in its whole text.

    ``found`` is an array of ``start``, ``kind`` (number in KINDS), ``end``,
    ``value`` and ``score``, ordered by start and kind. Positions count code
    points from 0, the end is exclusive. Per kind, matches are taken from the
    left without overlap, and those that fail their checks are dropped: parts of
    an address over 255, card numbers of fewer than 12 or more than 19 digits or
    with a wrong check digit, phone numbers of fewer than 9 or more than 15
    digits, bank accounts with a wrong remainder. Different kinds may overlap.

    Null and empty texts have an empty array. Rows with null or repeated ids are
    scanned each on its own. Only the matches are shuffled, never the texts.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    proposals = F.flatten(F.array(*(_proposals(whole, n, kind) for n, kind in enumerate(KINDS.values()))))
    hits = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("key_id"),
                        proposals.alias("proposals"))
            .select("row", "key_id", F.inline_outer("proposals"))
            .select("row", "key_id", "kind", "at", "gap", "value", F.char_length("value").alias("size"),
                    F.when(_valid(F.col("kind"), F.col("value")), _score(F.col("kind"), F.col("context")))
                    .alias("score"))
            .repartition("row"))
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end", "value", "score")
    return (hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
            .groupBy("row", "key_id")
            .agg(F.sort_array(F.collect_list(F.when(F.col("score").isNotNull(), span))).alias("found"))
            .select(F.col("key_id").alias(doc_id), "found"))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: numbers of spans of the basic kinds, a digest of them, all spans and the highest score."""
    found = F.col("found")
    basic = F.filter(found, lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter(found, lambda s: s["kind"] == n)).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(BASE_KINDS)]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(found).alias("spans"),
        F.coalesce(F.array_max(F.transform(found, lambda s: s["score"])), F.lit(0.0)).alias("score"))
