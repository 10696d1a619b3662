"""Find personal data in texts: patterns propose spans, checksums confirm them, words nearby add
to their score. Everything is built-in column functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table

BLOCK = 256


def is_ip(found: Column) -> Column:
    """Whether each of four numbers is 255 at most."""
    part = r"0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    return found.rlike(rf"^{part}(\.{part}){{3}}$")


def is_card(found: Column) -> Column:
    """Whether there are 14 to 19 digits whose Luhn checksum is right."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)


def is_phone(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", "")).between(10, 15)


def is_iban(found: Column) -> Column:
    """Whether the account number, its first four characters moved to the end and letters read as
    10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(found, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda left, c: F.when(
        c <= "9", (left * 10 + F.ascii(c) - 48) % 97).otherwise((left * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``context`` words within 40 characters add 0.4 to ``score``.
    Texts without the character ``sign``, or without a digit if there is none, are not searched."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    sign: str = ""


#: A run starts where none of its characters comes before, or where the last match ended. Repeats are
#: possessive. So no text, however long, makes a pattern try the same characters again and again.
START = r"(?:\G|(?<![{0}]))[{0}]++"
CONTACTS = (
    Kind("email", START.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.6, "mail|contact|write to", "@"),
    Kind("ip", START.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, 0.5, "address|host|login|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", is_card, 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone, 0.6, "phone|call|tel|mobile|fax", "+"),
)
NUMBERS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         is_iban, 0.6, "iban|account|transfer"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda found: F.lit(True), 0.2,
         "ssn|social security"),
)


def running_totals(sizes: Column) -> Column:
    """0 and the running totals of an array of numbers. Totals are built by blocks, so that long
    arrays are not copied once for each entry."""
    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: totals(F.slice(sizes, at, BLOCK)))
    done = F.aggregate(blocks, F.array(F.array(F.lit(0).cast("long"))), lambda done, block: F.concat(
        done, F.array(F.transform(F.slice(block, 2, BLOCK), lambda x: x + F.element_at(F.element_at(done, -1), -1)))))
    return F.flatten(done)


def personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] = ["doc_id"],
                  kinds: tuple[Kind, ...] = CONTACTS + NUMBERS, min_score: float = 0.5) -> DataFrame:
    """The ``keep`` columns and ``found``: the spans of personal data in each whole text.

    A span is (start, rank, end, kind, score), in order of its start and the kind's place in
    ``kinds``; positions count characters from 0, the end is exclusive. Matches of one kind never
    overlap; a match that its checksum refuses is dropped and not tried again in part. Null texts
    and texts without personal data get an empty array.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("row"), text.alias("text"), text.rlike("[0-9]").alias("digits"))

    def added(name: str, column: Callable[[str, Kind], Column]) -> DataFrame:
        return rows.select("*", *[column(k.name, k).alias(f"{name}_{k.name}") for k in kinds])

    rows = added("gaps", lambda _, kind: F.when(
        F.contains("text", F.lit(kind.sign)) if kind.sign else F.col("digits"), F.split("text", kind.pattern, -1)))
    rows = added("hits", lambda name, kind: F.when(
        F.size(f"gaps_{name}") > 1, F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))))
    rows = added("sizes", lambda name, _: F.when(F.col(f"hits_{name}").isNotNull(), F.zip_with(
        f"gaps_{name}", f"hits_{name}",
        lambda gap, hit: (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).cast("long"))))
    rows = added("ends", lambda name, _: F.when(F.col(f"hits_{name}").isNotNull(), running_totals(F.col(f"sizes_{name}"))))

    def spans(rank: int, kind: Kind) -> Column:
        gaps, ends = F.col(f"gaps_{kind.name}"), F.col(f"ends_{kind.name}")

        def span(hit: Column, at: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, at), F.lit(40)), F.left(F.get(gaps, at + 1), F.lit(40)))
            score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), 0.4).otherwise(0.0)
            end = F.get(ends, at + 1)
            return F.when(kind.valid(hit), F.struct(
                (end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                F.lit(kind.name).alias("kind"), score.alias("score")))

        return F.filter(F.transform(f"hits_{kind.name}", span), lambda s: s.isNotNull() & (s["score"] >= min_score))

    each = F.filter(F.array(*[spans(rank, k) for rank, k in enumerate(kinds)]), lambda found: found.isNotNull())
    found = F.array_sort(F.flatten(each))
    return rows.select("row.*", found.alias("found"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document: a count per kind of contact, all spans, and a digest of the
    spans of contacts alone."""
    rows = personal_data(corpus_table(spark, path, "documents"))
    of = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    contacts = F.filter("found", lambda s: s["rank"] < len(CONTACTS))
    return rows.select("doc_id", *[of(k.name) for k in CONTACTS],
                       F.sha2(listed(contacts), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
