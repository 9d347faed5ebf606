"""Personal data found by pattern, and by labels learned from what the patterns found.

Seeds are e-mail addresses, IP addresses, card and phone numbers in their plain forms. A label is
the word and sign in front of a value, as in ``Phone: ...``. Labels and values form a graph: a
label earns confidence for a kind from the values after it that are believed to be of that kind,
and a value is believed as far as the best of its labels. A few rounds spread belief from the
seeds; labels that end up confident then mark values whose form the seed patterns do not know.

Everything here is made of Spark's own column functions. Texts stay in place; only labels and
hashed values are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import table, written
from rivulet.operators.joins import broadcast_if_small

#: Patterns look behind themselves to start where a run of their characters starts, or where the
#: last match ended (\\G), so that long runs are read once.
SEEDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Characters without which a pattern cannot match, tested first.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = list(SEEDS)
#: Values that a label can lead to: number groups, and addresses with a spelled-out at sign.
LABELLED = (
    r"(?<=[:=#] ?)(?:[(+]?[0-9](?:[ ().-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z@])"
    r"|[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++)"
)
LABEL = r"([\p{L}]{1,40}) ?[:=#] ?$"
MARK, INSTEAD = "\ue000", "\ue001"

ROUNDS = 3
CONFIDENT = 0.8
#: A label needs so many different believed values.
LEAST_VALUES = 5
#: Tables up to this measured size are sent to every task.
BROADCAST_BYTES = 16 << 20


def found(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Matches as ``array<struct<start, end, value, before>>``, positions in code points.

    The matches are fenced with a private-use character, which is first replaced in the text by
    another one that no pattern matches either.
    """
    clean = F.translate(text, MARK, INSTEAD)
    parts = F.split(F.regexp_replace(clean, f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    empty = F.expr("cast(array() as array<struct<start: long, end: long, value: string, before: string>>)")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), empty.alias("out"))

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        return F.struct(end.alias("at"), F.right(part, F.lit(48)).alias("before"), F.concat(state["out"], F.array(match)).alias("out"))

    # Parts alternate between plain text and matches; every part is kept here and then each second.
    each = F.aggregate(parts, start, add, lambda s: F.filter(s["out"], lambda x, k: k % 2 == 1))
    return F.when(F.contains(text, F.lit(needs)) if needs else F.lit(True), F.when(F.size(parts) > 1, each))


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*([1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


SPANS = "array<struct<start: long, rank: int, end: long, kind: string, value: string, before: string>>"


def span(match: Column, rank: Column, kind: Column) -> Column:
    """A match with its kind, led by the fields that spans are sorted by."""
    return F.struct(
        match["start"].alias("start"), rank.alias("rank"), match["end"].alias("end"), kind.alias("kind"),
        match["value"].alias("value"), match["before"].alias("before"),
    )


def _seeds_of(text: Column, kind: str) -> Column:
    matches = F.filter(found(text, SEEDS[kind], NEEDS.get(kind)), lambda m: valid(kind, m["value"]))
    spans = F.transform(matches, lambda m: span(m, F.lit(KINDS.index(kind)), F.lit(kind)))
    return F.coalesce(spans, F.array().cast(SPANS))


def seeds(text: Column) -> Column:
    """Seed matches of all kinds, sorted by start and kind."""
    return F.array_sort(F.concat(*(_seeds_of(text, kind) for kind in SEEDS)))


def label_of(before: Column) -> Column:
    return F.lower(F.regexp_extract(before, LABEL, 1))


def may_have_labels(text: Column) -> Column:
    """A quick test that leaves out most texts without a labelled value."""
    return text.rlike(LABEL[:-1] + "[(+0-9A-Za-z]")


def learn_labels(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(label, kind)`` of each confident label, scored over all of ``docs`` from the seed matches."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    labelled = docs.where(may_have_labels(text)).select(text.alias("text"))
    seen = labelled.select(F.explode(seeds(F.col("text"))).alias("m")).select("m.kind", "m.value", "m.before")
    other = labelled.select(F.explode(found(F.col("text"), LABELLED)).alias("m")).select(
        F.lit(None).cast("string").alias("kind"), "m.value", "m.before"
    )
    value = F.xxhash64(F.lower(F.regexp_replace("value", r"[^0-9A-Za-z@]", "")))
    links = seen.union(other).select(label_of(F.col("before")).alias("label"), value.alias("value"), "kind")
    links = written(links.where("label != ''").groupBy("label", "value").agg(F.max("kind").alias("kind")), "labels")
    sure = links.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("belief"))
    belief = sure
    for _ in range(ROUNDS):
        votes = links.select("label", "value").join(belief, "value").groupBy("label", "kind").agg(
            F.sum("belief").alias("votes"), F.count("*").alias("values")
        )
        size = links.groupBy("label").agg(F.count("*").alias("size"))
        scores = votes.join(size, "label").withColumn("score", F.col("votes") / (F.col("size") + 1))
        scores = written(scores.where(F.col("values") >= LEAST_VALUES), "scores")
        heard = links.where("kind is null").select("label", "value").join(scores, "label")
        belief = sure.union(heard.groupBy("value", "kind").agg(F.max("score").alias("belief")))
    best = scores.where(F.col("score") >= CONFIDENT).groupBy("label")
    return written(best.agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")), "confident-labels")


def labels_of_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, kinds)`` of each text in ``texts`` (``key``, ``text``) that has a confident label in
    front of a value: a map from its labels to their kinds."""
    values = F.transform(found(F.col("text"), LABELLED), lambda m: label_of(m["before"]))
    used = texts.where(may_have_labels(F.col("text"))).select("key", F.explode(F.array_distinct(values)).alias("label"))
    known = used.join(broadcast_if_small(labels, BROADCAST_BYTES), "label")
    return known.groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("label", "kind"))).alias("kinds"))


def with_labelled(text: Column, base: Column, kinds: Column) -> Column:
    """``base`` and the values whose label is in ``kinds`` and that overlap no span of ``base``."""
    ranks = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))
    more = F.transform(
        found(text, LABELLED),
        lambda m: span(m, ranks[kinds[label_of(m["before"])]], kinds[label_of(m["before"])]),
    )
    new = lambda m: m["kind"].isNotNull() & ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    return F.when(kinds.isNotNull(), F.array_sort(F.concat(base, F.filter(more, new)))).otherwise(base)


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(row, base, spans)`` for each row of ``docs``; ``row`` is the input row as a struct.

    ``base`` holds the seed matches and ``spans`` also the values that a confident label marks and
    that overlap no seed match, each ``array<struct<start, rank, end, kind, value, before>>`` sorted
    by start and kind. Both are empty for a null or empty text.

    Labels stay a table and meet the texts' own labels in a join, so their number has no limit. What
    they say about a text comes back by the text's hash.
    """
    labels = learn_labels(docs, text_col)
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    if labels.isEmpty():
        return rows.select("row", seeds(text).alias("base")).withColumn("spans", F.col("base"))
    keyed = rows.withColumn("key", F.md5(text))
    kinds = written(labels_of_texts(keyed.select("key", text.alias("text")), labels), "text-labels")
    joined = keyed.join(broadcast_if_small(kinds, BROADCAST_BYTES), "key", "left")
    based = joined.select("row", "kinds", seeds(text).alias("base"))
    return based.select("row", "base", with_labelled(text, F.col("base"), F.col("kinds")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        put = F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], put).otherwise(state["out"]).alias("out")
        )

    rest = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, add, rest)).otherwise(text)


def as_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the places of personal data: counts and a checksum of the plain forms, and all."""
    spans = personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return spans.select(
        "row.doc_id", *map(count, KINDS), F.sha2(as_list(F.col("base")), 256).alias("base_sha256"), as_list(F.col("spans")).alias("spans")
    )
