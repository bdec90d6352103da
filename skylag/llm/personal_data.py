"""Personal data in texts: known formats, and identifiers found by context.

Emails, addresses, cards and phones have formats.  Other identifiers (customer
or passport numbers, say) differ by issuer, but are introduced by the same
words.  The words before known entities are lexical patterns; patterns and the
values they introduce form a graph, and scores pass back and forth over it:
a pattern is trusted if most of its values are known, and a value is known if
a trusted pattern introduces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.llm.spans import span_summary
from skylag.llm.storage import read_documents, stored

BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_KIND = "identifier"
ROUNDS = 3
# A pattern is trusted if it introduces at least so many different known
# values, and they are at least this share of all values it introduces.
MIN_KNOWN_VALUES = 5
MIN_CONFIDENCE = 0.8
# A value found by context alone has at least so many digits.
MIN_DIGITS = 5

# A run of characters is entered only at its first one (or where the last match
# ended), so long runs without a match take linear time.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_VALUE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
# The last whole words of a text; a word that it ends in is none of them.
_TWO_WORDS = r"(\s\S++\s++\S++\s++)\S*+\z"
_LAST_WORDS = r"(?<!\S)((?:\S++\s++){1,2}+)\S*+\z"
_CLOSING = r"""(?<![.,;:!?)\]"'])[.,;:!?)\]"']++\z"""
_OTHER = "other"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9."""
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _found(text: Column, kind: str, pattern: str, possible: Column) -> Column:
    """Matches of ``pattern`` in order, each with the length of the text since the
    last one and with that text, or its last words if it has two."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<kind:string,value:string,gap:int,between:string>>")
    return F.when(possible, F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), value.alias("value"), F.char_length(gap).alias("gap"),
        F.coalesce(F.nullif(F.regexp_extract(gap, _TWO_WORDS, 1), F.lit("")), gap).alias("between")))).otherwise(nothing)


def _placed(rows: DataFrame) -> DataFrame:
    """Entities of known formats and other values with digits: ``row, kind, start,
    end, before, value``.  ``before`` holds the two whole words before the value;
    they are looked for back to the last match but two.
    """
    order = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.char_length("value").cast("long")).over(order)
    back = [F.lag(c, n).over(order) for n in (2, 1) for c in ("between", "value")]
    one = rows.select("row", F.posexplode("matches").alias("pos", "m")).select("row", "pos", "m.*")
    placed = one.select("row", "kind", (end - F.char_length("value")).alias("start"), end.alias("end"),
                        F.regexp_extract(F.concat_ws("", *back, "between"), _LAST_WORDS, 1).alias("before"), "value")
    n_digits = F.length(_digits(F.col("value")))
    holds = {"ip": F.col("value").rlike(_OCTETS), "card": n_digits.between(14, 19) & _passes_luhn(F.col("value")), "phone": n_digits.between(10, 15)}
    return placed.where(F.coalesce(*[F.when(F.col("kind") == kind, rule) for kind, rule in holds.items()], F.lit(True)))


def _introduced_values(placed: DataFrame) -> DataFrame:
    """Entities of known formats, and other values with digits, with the word
    and the two words before each as its patterns: ``row, start, end, value,
    pattern, known``."""
    one = placed.withColumn("known", F.col("kind") != _OTHER)
    # A value that an entity overlaps is no other value.  In order of their starts,
    # only the furthest end before it and the next start behind it matter.
    order = Window.partitionBy("row").orderBy("start")
    earlier = F.max(F.when(F.col("known"), F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    backwards = Window.partitionBy("row").orderBy(F.desc("start"))
    later = F.min(F.when(F.col("known"), F.col("start"))).over(backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    free = one.withColumns({"earlier": earlier, "later": later}).where(
        "known or (coalesce(earlier <= start, true) and coalesce(later >= end, true))")
    patterns = F.array(*(F.regexp_replace(F.regexp_extract(F.lower("before"), rf"(?<!\S)({words})\s++\z", 1), r"\s+", " ")
                         for words in (r"\S++", r"\S++\s++\S++")))
    value = F.when(F.col("known"), F.col("value")).otherwise(F.regexp_replace("value", _CLOSING, ""))
    return free.select("row", "start", (F.col("start") + F.char_length(value)).alias("end"),
                       value.alias("value"), F.explode(patterns).alias("pattern"), "known").where("pattern <> ''")


def identifiers_by_context(introduced: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Values of ``introduced`` that trusted patterns make known, with their
    places.  Scores start at the known values and pass over the graph of
    patterns and values ``rounds`` times."""
    edges = introduced.groupBy("pattern", "value").agg(F.max(F.col("known").cast("double")).alias("seed"))
    edges = stored(edges.where((F.col("seed") > 0) | (F.length(_digits(F.col("value"))) >= MIN_DIGITS)), "patterns")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum("score").alias("support"))
        trusted = patterns.where((F.col("confidence") >= MIN_CONFIDENCE) & (F.col("support") >= MIN_KNOWN_VALUES))
        values = (edges.join(trusted, "pattern").groupBy("value").agg(F.max("confidence").alias("passed")))
        scored = stored(edges.join(values, "value", "left").select(
            "pattern", "value", "seed", F.greatest("seed", F.coalesce("passed", F.lit(0.0))).alias("score")), "patterns")
    found = scored.where(F.col("score") >= MIN_CONFIDENCE).select("pattern", "value")
    return introduced.where("not known").join(found, ["pattern", "value"], "left_semi").select("row", "start", "end")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of ``(kind, start, end)`` in code
    points, per row of ``docs`` (``doc_id, text``); null text has no spans.  Rows
    that share a doc_id, or have none, are each searched for themselves."""
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(
        _found(text, "email", _EMAIL, text.contains("@")), _found(text, "ip", _IP, text.rlike(r"[0-9]\.[0-9]")),
        _found(text, "card", _CARD, text.rlike("[0-9]")), _found(text, "phone", _PHONE, text.contains("+")),
        _found(text, _OTHER, _VALUE, text.rlike("[0-9]")))
    # Row numbers are written with the rows, so they hold for all later steps.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), matches.alias("matches")), "matches")
    placed = stored(_placed(rows), "entities")
    spans = placed.where(F.col("kind") != _OTHER).select("row", "kind", "start", "end").unionByName(
        identifiers_by_context(_introduced_values(placed)).distinct().withColumn("kind", F.lit(CONTEXT_KIND)))
    found = spans.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and spans."""
    return personal_data_spans(read_documents(spark, data_dir)).select(
        "doc_id", *span_summary(F.col("found"), BASE_KINDS, [CONTEXT_KIND]))
