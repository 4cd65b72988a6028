"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Blanking them
isn't enough where a word near them, such as a name, stands almost nowhere else in the
corpus: whoever reads the word knows the person. Information theory measures this. With
p the share of a word's occurrences that stand near an entity, seeing the word leaves
-log2(p) bits of doubt about the entity; its pointwise mutual information with the entity is the
entity's information content less that rest. Words that leave no doubt are removed, and
words that leave little are generalised to their kind.

Everything is built-in DataFrame functions. Texts are read twice, for the spans and for the
corpus counts of words, and never shuffled for finding; only mentions with a few words
around them are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.runtime import checkpoint_root

#: Patterns of the kinds, in order. Possessive runs that begin where a run begins, or where the
#: last match ended, find what plain runs find, in time proportional to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters on either side of a mention whose words count as near it.
NEAR = 60
_WORD = r"\p{L}\p{N}"
_SPAN = "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"
_MARK, _OTHER = "\x01", "\x02"  # control characters that no pattern contains


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def located(text: Column, pattern: str, kind: str, first: Column) -> Column:
    """All matches of a pattern with their places and up to NEAR characters on either side.

    Places are code points, counted from ``first`` at the text's first one.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")

    def spans(parts: Column) -> Column:
        # Parts alternate between what is around the matches and the matches.
        starts = F.aggregate(parts, F.array(first), lambda a, part: F.array_append(a, F.element_at(a, -1) + F.length(part)))
        one = lambda at, i: F.struct(
            F.lit(kind).alias("kind"), at[i].alias("start"), at[i + 1].alias("end"), parts[i].alias("value"),
            F.right(parts[i - 1], F.lit(NEAR)).alias("before"), F.left(parts[i + 1], F.lit(NEAR)).alias("after"),
        )
        places = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
        return F.when(F.size(parts) > 1, _let(starts, lambda at: F.transform(places, lambda i: one(at, i)))).otherwise(F.array().cast(_SPAN))

    return _let(F.split(marked, _MARK, -1), spans)


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    upto255 = lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
    return (
        F.when(span["kind"] == "ip", F.forall(F.split(span["value"], r"\."), upto255))
        .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def mentions(text: Column) -> Column:
    """All valid matches in a text, by kind and then place. A match that fails its check is dropped as a whole."""
    # A line feed at either end lets the first and last word end there.
    whole = F.concat(F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n"))
    return F.concat(*(F.filter(located(whole, pattern, kind, F.lit(-1)), _valid) for kind, pattern in PATTERNS.items()))


def _nearby_words(found: DataFrame) -> DataFrame:
    """Words near each mention: ``id, text_hash, copies`` (equal rows), ``entity, word, start, end``.

    A mention's surroundings end where another mention begins. Words of fewer than three
    characters, or cut off at that end or after NEAR characters, don't count.
    """
    spans = found.select("id", "text_hash", F.explode("mentions").alias("m")).groupBy("id", "text_hash", "m").agg(F.count("*").alias("copies"))
    by_place = Window.partitionBy("id", "text_hash").orderBy("m.start", "m.end", "m.kind")
    spans = spans.select(
        "id", "text_hash", "copies", "m.*",
        F.max("m.end").over(by_place.rowsBetween(Window.unboundedPreceding, -1)).alias("last_end"),
        F.lead("m.start").over(by_place).alias("next_start"),
    )
    digits = F.regexp_replace("value", "[^0-9]", "")
    spans = spans.select(
        "id", "text_hash", "copies", "start", "end",
        F.when(F.col("kind").isin("card", "phone"), digits).otherwise(F.lower("value")).alias("entity"),
        F.right("before", F.coalesce(F.least(F.length("before"), F.col("start") - F.col("last_end")), F.length("before"))).alias("before"),
        F.left("after", F.coalesce(F.least(F.length("after"), F.col("next_start") - F.col("end")), F.length("after"))).alias("after"),
    )
    left = located(F.col("before"), rf"(?<=[^{_WORD}])[{_WORD}]{{3,}}+", "word", F.col("start") - F.length("before"))
    right = located(F.col("after"), rf"[{_WORD}]{{3,}}+(?=[^{_WORD}])", "word", F.col("end"))
    words = spans.select("id", "text_hash", "copies", "entity", F.explode(F.concat(left, right)).alias("w"))
    # Between two mentions of one entity a word is near both; it counts once.
    return words.select(
        "id", "text_hash", "copies", "entity", F.lower("w.value").alias("word"), F.col("w.start").alias("start"), F.col("w.end").alias("end")
    ).dropDuplicates(["id", "text_hash", "entity", "start"])


def disclosing_words(nearby: DataFrame, docs: DataFrame, doubt_bits: float, min_texts: int, text: str = "text") -> DataFrame:
    """``entity, word, doubt``: words that leave at most ``doubt_bits`` bits of doubt about an entity near them.

    ``doubt`` is -log2 of the share of the word's occurrences in all of ``docs`` that stand near
    the entity. Words near it in fewer than ``min_texts`` different texts prove nothing and are left out.
    """
    near = nearby.groupBy("entity", "word", "text_hash").agg(F.sum("copies").alias("near")).groupBy("entity", "word")
    near = near.agg(F.sum("near").alias("near"), F.count("*").alias("texts")).where(F.col("texts") >= min_texts).drop("texts")
    everywhere = docs.select(F.explode(F.split(text, rf"[^{_WORD}]+")).alias("word")).where("length(word) > 2")
    counts = everywhere.groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("everywhere"))
    doubt = F.log2(F.greatest(F.col("everywhere") / F.col("near"), F.lit(1.0)))
    return near.join(counts, "word").select("entity", "word", doubt.alias("doubt")).where(F.col("doubt") <= doubt_bits)


def find_personal_data(
    docs: DataFrame, doubt_bits: float = 1.0, min_texts: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its ``spans``: mentions of every kind in order, then the words that give one away.

    A span has ``kind`` (email, ip, card, phone or word), ``start`` and ``end`` in code points, and for
    words the ``doubt`` they leave, in bits. ``text_hash`` tells texts with one key apart. Null and empty
    texts have no spans. Keys may be null or repeated, and equal rows have equal spans. Other columns are
    ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), mentions(F.col(text)).alias("mentions")).checkpoint()
    nearby = _nearby_words(found).checkpoint()
    flagged = nearby.join(disclosing_words(nearby, docs, doubt_bits, min_texts, text), ["entity", "word"])
    flagged = flagged.groupBy("id", "text_hash", "start", "end").agg(F.min("doubt").alias("doubt"))
    words = flagged.groupBy(F.col("id").alias("word_id"), F.col("text_hash").alias("word_hash")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "doubt"))).alias("words")
    )
    span = lambda kind, s, doubt: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), doubt.alias("doubt"))
    base = F.transform("mentions", lambda m: span(m["kind"], m, F.lit(None).cast("double")))
    added = F.transform(F.coalesce("words", F.array()), lambda w: span(F.lit("word"), w, w["doubt"]))
    slim = found.select("id", "text_hash", F.transform("mentions", lambda m: m.dropFields("value", "before", "after")).alias("mentions"))
    joined = slim.join(words, F.expr("id <=> word_id and text_hash = word_hash"), "left")
    return joined.select(F.col("id").alias(key), "text_hash", F.concat(base, added).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """A text with its spans blanked: ``[EMAIL]`` and so on for mentions; nothing for words that leave no
    doubt, and ``[NAME]``, ``[WORD]`` or ``[NUMBER]`` for those that leave some."""
    shape = lambda word: F.when(word.rlike(r"^\p{N}+$"), "[NUMBER]").when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    piece = lambda start, end: F.substring(text, start + 1, end - start)

    def blank(state: Column, s: Column) -> Column:
        instead = F.when(s["kind"] != "word", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).when(s["doubt"] == 0, "").otherwise(
            shape(piece(s["start"], s["end"]))
        )
        # Of mentions that overlap, the first is named and the rest is blanked with it.
        new = F.when(s["start"] >= state["at"], F.array(piece(state["at"], s["start"]), instead)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], new).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["doubt"].alias("doubt"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, blank, rest)).otherwise(text)


def sanitise(docs: DataFrame, doubt_bits: float = 1.0, min_texts: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data and the words that give it away blanked in ``text``; see :func:`sanitised`."""
    spans = find_personal_data(docs, doubt_bits, min_texts, key, text).where(F.size("spans") > 0).distinct()
    found = spans.select(F.struct(F.col(key).alias("key"), F.col("text_hash").alias("hash"), "spans").alias("found"))
    same = docs[key].eqNullSafe(found["found.key"]) & (F.xxhash64(docs[text]) == found["found.hash"])
    clean = F.when(found["found"].isNull(), docs[text]).otherwise(sanitised(docs[text], found["found.spans"])).alias(text)
    return docs.join(found, same, "left").select(*(clean if c == text else docs[c] for c in docs.columns))
