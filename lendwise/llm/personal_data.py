"""Find personal data: plain formats, and what a boosted-tree model takes for it.

Emails, IP addresses, payment cards and phone numbers in their plain formats are always
found. Broader patterns propose further candidates: numbers of any layout, spelt-out
addresses and long mixed tokens. Candidates that a strict rule accepts or rules out teach a
model of gradient-boosted trees over format and context; it judges the others. The cut-off
is the lowest probability at which the labelled candidates held out reach the wanted precision.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.session import materialize

# Plain formats. A match begins where no earlier one could have, which keeps long texts quick.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Kinds of spans, in the order in which results list them.
KINDS = [*FORMATS, "secret"]

# Broader patterns: numbers of five digits or more, addresses with the sign spelt out, long tokens.
PROPOSALS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().,/:-]{0,2}+[0-9]){4,}+(?![0-9A-Za-z])",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]?(?:at|@)[)\]]? ?[A-Za-z0-9-]++ ?[(\[]?(?:dot|\.)[)\]]? ?[A-Za-z]{2,}+",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}

# Words before a value that say that it is secret.
SECRET_CUE = r"(?i)(token|secret|password|passwd|pwd|key)[\"']? ?[:=] ?[\"']?$"

# Characters of context before a candidate.
CONTEXT = 24

# Share of the candidates accepted that must be right among those held out.
PRECISION = 0.98

SPAN = "struct<start:int,end:int,value:string>"


def _places(text: str, pattern: str) -> Column:
    """All matches with their first character and end, from the lengths of what lies between them."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(
        f"""aggregate(
            arrays_zip(split({text}, '{quoted}', -1), regexp_extract_all({text}, '{quoted}', 0)),
            cast(struct(0, array()) as struct<at:int,found:array<{SPAN}>>),
            (s, x) -> if(x.`1` is null, s, struct(
                s.at + length(x.`0`) + length(x.`1`) as at,
                concat(s.found, array(struct(s.at + length(x.`0`) as start, s.at + length(x.`0`) + length(x.`1`) as end, x.`1` as value))) as found
            )),
            s -> s.found)"""
    )


def _valid(kind: str, spans: Column) -> Column:
    """Spans of a plain format that pass its check."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    if kind == "ip":
        # Longer parts are over 255 unless they begin with zeros.
        return F.filter(spans, lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike("^0*+([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.filter(spans, lambda s: F.call_function("luhn_check", digits(s)))
    if kind == "phone":
        return F.filter(spans, lambda s: F.length(digits(s)).between(9, 15))
    return spans


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _candidates(found: DataFrame) -> DataFrame:
    """One row per proposed span that is no plain find, and per plain find, with features and label.

    ``label`` is 1 for what a strict rule accepts, 0 for what can't be personal (too few digits, a
    card's length with a wrong check digit, a token without letters or digits), and null for what
    the model must judge.
    """
    rows = found.select("row", F.explode("proposals").alias("span"), "plain").select("row", "span.*", "plain")
    inside = F.exists("plain", lambda p: (p["start"] < F.col("end")) & (F.col("start") < p["end"]))
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    features = {
        "length": F.length("value").cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "capitals": count("[A-Z]"),
        "digit_runs": count("[0-9]++"),
        "turns": count("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        "dots": count("[.,]"),
        "dashes": count("-"),
        "signs": count(r"[+()@\[\]]"),
        "first": F.coalesce(F.regexp_extract("value", "[0-9]", 0).try_cast("double"), F.lit(-1.0)),
        "assigned": F.col("before").rlike(r"[:=] ?[\"']?$").cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
    }
    rows = rows.select("row", "kind", "start", "end", "value", "before", inside.alias("plain"), *[c.alias(n) for n, c in features.items()])
    secret = (F.col("kind") == "secret") & F.col("before").rlike(SECRET_CUE) & (F.col("digits") > 0)
    number, token = F.col("kind") == "number", F.col("kind") == "secret"
    harmless = number & ((F.col("digits") < 9) | F.col("digits").between(13, 19)) | token & ((F.col("digits") == 0) | (F.col("letters") == 0))
    return rows.withColumn("label", F.when(F.col("plain") | secret, 1.0).when(harmless, 0.0))


FEATURES = ["length", "digits", "letters", "capitals", "digit_runs", "turns", "dots", "dashes", "signs", "first", "assigned", "quoted"]


def accept_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates that are personal data by their label or by the model, with their ``score``.

    All labelled candidates count: three in four teach the model, the others set the cut-off. Those
    with equal features and label are one row whose weight is their number.
    """
    held_out = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4)) == 0
    alike = candidates.where("label is not null").groupBy("label", held_out.alias("held_out"), *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    lessons = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(alike.orderBy(*FEATURES, "label")), "personal-lessons")
    known = candidates.where("label = 1").withColumn("score", F.lit(1.0))
    if lessons.where("not held_out").select("label").distinct().count() < 2:
        return known
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(lessons.where("not held_out"))
    chance = vector_to_array("probability")[1]
    held = model.transform(lessons.where("held_out")).select("label", "weight", chance.alias("score"))
    steps = F.explode(F.array(*[F.lit(k / 20) for k in range(10, 20)])).alias("cutoff")
    precise = held.select("*", steps).where("score >= cutoff").groupBy("cutoff").agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("precision"))
    cutoff = precise.where(F.col("precision") >= PRECISION).agg(F.min("cutoff")).first()[0]
    if cutoff is None:
        return known
    unknown = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates.where("label is null"))
    judged = model.transform(unknown).withColumn("score", chance).where(F.col("score") >= cutoff)
    return known.unionByName(judged.select(known.columns))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns the id column, ``plain`` and ``added``: arrays of ``kind``, ``start`` and ``end``
    (characters from 0, end exclusive), sorted by kind as in KINDS and then by start. No added span
    overlaps a plain one, and of added ones that overlap, the first stays. Null and
    empty texts have none; repeated rows are each returned; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    digits, sign = F.col("text").rlike("[0-9]"), F.col("text").contains("@")
    nothing = F.array().cast(f"array<{SPAN}>")
    for kind, pattern in FORMATS.items():
        spans = F.when(sign if kind == "email" else digits, _places("text", pattern)).otherwise(nothing)
        rows = rows.withColumn(kind, _labelled(_valid(kind, spans), kind))
    worth = {"number": digits, "secret": digits, "address": sign | F.lower("text").rlike(r" [(\[]?at[)\]]? \S+ ?[(\[]?dot")}
    proposed = []
    for kind, pattern in PROPOSALS.items():
        spans = F.when(worth[kind], _places("text", pattern)).otherwise(nothing)
        before = lambda s: F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
        proposed.append(
            F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), before(s).alias("before")))
        )
    # Row numbers stay as they are written here.
    found = materialize(
        rows.select(
            F.monotonically_increasing_id().alias("row"), "id", F.concat(*FORMATS).alias("plain"), F.concat(*proposed).alias("proposals")
        ),
        "personal-data",
    )
    accepted = accept_candidates(materialize(_candidates(found), "personal-candidates")).where("not plain")
    digits = F.col("digits")
    kind = F.when(F.col("kind") == "address", "email").when(F.col("kind") == "secret", "secret").when(digits > 12, "card").otherwise("phone")
    span = F.struct(F.col("start"), F.col("end"), kind.alias("kind"))
    # In order of their starts, a span that begins before the last kept one ends gives way.
    alone = F.expr(
        "aggregate(array_sort(collect_list(span)), cast(array() as array<struct<start:int,end:int,kind:string>>),"
        " (kept, s) -> if(size(kept) > 0 and element_at(kept, -1).end > s.start, kept, concat(kept, array(s))))"
    )
    added = accepted.select("row", span.alias("span")).groupBy("row").agg(alone.alias("added"))
    place = {kind: k for k, kind in enumerate(KINDS)}
    order = F.transform("added", lambda s: F.struct(F.create_map(*[F.lit(x) for p in place.items() for x in p])[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(order), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = found.select("row", "id", "plain").join(added, "row", "left")
    return joined.select(F.col("id").alias(id_column), "plain", F.coalesce(ordered, F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; ``spans`` may overlap."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
        F.struct(s["end"].alias("at"), F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("out"))
    )
    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
