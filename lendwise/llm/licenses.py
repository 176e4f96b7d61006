"""Find license statements by ordered signature rules.

Only texts that hold a word of some rule are searched. Where a word of theirs begins
the name of a license, the rules filed under that word look at what stands
before and after it. Among overlapping finds, one that lies inside another of
the same or a higher priority gives way.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import lower_ascii

# Words of a text in lower case: digits, a-z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license outright, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Licenses: label, first word of the name, and the rest of the name as a pattern over words that each end in a space.
NAMES = [
    ("mit", "mit", "(x11 |expat )?"),
    ("mit", "expat", ""),
    ("apache", "apache", "(software )?"),
    ("apache", "asl", ""),
    ("gpl", "gnu", "(general public |gpl )"),
    ("gpl", "general", "public "),
    ("gpl", "gpl", ""),
    ("gpl", "gplv2", ""),
    ("gpl", "gplv3", ""),
    ("lgpl", "gnu", "lesser general public "),
    ("lgpl", "lgpl", ""),
    ("agpl", "gnu", "affero general public "),
    ("agpl", "agpl", ""),
    ("gfdl", "gnu", "free documentation "),
    ("bsd", "bsd", "((2|3|4) clause )?"),
    ("bsd", "berkeley", "software distribution "),
    ("mpl", "mozilla", "public "),
    ("mpl", "mpl", ""),
    ("epl", "eclipse", "public "),
    ("epl", "epl", ""),
    ("cddl", "common", "development and distribution "),
    ("cpl", "common", "public "),
    ("cpal", "common", "public attribution "),
    ("eupl", "european", "union public "),
    ("eupl", "eupl", ""),
    ("artistic", "artistic", ""),
    ("isc", "isc", ""),
    ("zlib", "zlib", "(libpng )?"),
    ("boost", "boost", "software "),
    ("boost", "bsl", ""),
    ("unlicense", "unlicense", ""),
    ("wtfpl", "wtfpl", ""),
    ("python", "python", "(software foundation )?"),
    ("php", "php", ""),
    ("ruby", "ruby", ""),
    ("postgresql", "postgresql", ""),
    ("openssl", "openssl", ""),
    ("ofl", "sil", "open font "),
    ("odbl", "open", "(data commons )?(open )?database "),
    ("osl", "open", "software "),
    ("afl", "academic", "free "),
    ("ms-pl", "microsoft", "public "),
    ("ms-rl", "microsoft", "reciprocal "),
    ("upl", "universal", "permissive "),
    ("ncsa", "ncsa", "(open source )?"),
    ("intel", "intel", "(open source )?"),
    ("latex", "latex", "project public "),
    ("qpl", "q", "public "),
    ("cecill", "cecill", ""),
    ("public-domain", "public", "domain "),
    ("cc0", "cc0", ""),
    ("cc0", "cc", "zero "),
    ("cc-by", "cc", "by (?!sa |nc |nd )"),
    ("cc-by-sa", "cc", "by sa "),
    ("cc-by-nd", "cc", "by nd "),
    ("cc-by-nc", "cc", "by nc (?!sa |nd )"),
    ("cc-by-nc-sa", "cc", "by nc sa "),
    ("cc-by-nc-nd", "cc", "by nc nd "),
    ("cc-by", "creative", "commons attribution (?!share|non|no )"),
    ("cc-by-sa", "creative", "commons attribution share ?alike "),
    ("cc-by-nd", "creative", "commons attribution no ?deriv[a-z]* "),
    ("cc-by-nc", "creative", "commons attribution non ?commercial (?!share|no )"),
    ("cc-by-nc-sa", "creative", "commons attribution non ?commercial share ?alike "),
    ("cc-by-nc-nd", "creative", "commons attribution non ?commercial no ?deriv[a-z]* "),
]

# Sentences of the licenses' own texts: label, words before a rare word, that word, and what follows as in NAMES.
SENTENCES = [
    ("mit", "permission is ", "hereby", "granted free of charge to any person obtaining a copy of this "),
    ("mit", "notice shall be included in all copies or ", "substantial", "portions of the software "),
    ("boost", "permission is ", "hereby", "granted free of charge to any person or organization obtaining a copy of "),
    ("ofl", "permission is ", "hereby", "granted free of charge to any person obtaining a copy of the font "),
    ("isc", "software for any purpose with or without fee is ", "hereby", "granted provided that the above copyright notice "),
    ("0bsd", "software for any purpose with or without fee is ", "hereby", "granted the software is provided as is "),
    ("hpnd", "its documentation for any purpose (and )?without fee is ", "hereby", "granted "),
    ("postgresql", "without fee and without a written agreement is ", "hereby", "granted "),
    ("apache", "conditions of this license each contributor ", "hereby", "grants to you a perpetual worldwide non exclusive "),
    ("apache", "required by applicable law or agreed to in ", "writing", "software distributed under the license is distributed on an as is basis "),
    ("bsd", "", "redistribution", "and use in source and binary forms (with or without modification are permitted )?"),
    ("bsd", "", "redistributions", "of source code must retain the (above )?copyright notice "),
    ("bsd", "", "redistributions", "in binary form must reproduce the (above )?copyright notice "),
    ("bsd", "may be used to ", "endorse", "or promote products derived from this software "),
    ("zlib", "origin of this software must not be ", "misrepresented", ""),
    ("zlib", "versions must be plainly marked as such and must not be ", "misrepresented", "as being the original software "),
    ("gpl", "program is distributed in the hope that it will be ", "useful", "but without any warranty "),
    ("mpl", "", "covered", "software is provided under this license on an as is basis "),
    ("wtfpl", "is permitted to copy and distribute ", "verbatim", "or modified copies of this license document "),
    ("unlicense", "this is free and ", "unencumbered", "software released into the public domain "),
    ("cc0", "who associated a work with this ", "deed", "has dedicated the work to the public domain "),
    ("artistic", "the ", "intent", "of this document is to state the conditions under which a package "),
    ("python", "", "psf", "is making python available to licensee on an as is basis "),
    ("public-domain", "the author ", "disclaims", "copyright to this source code "),
    ("mit", "associated documentation files the software to ", "deal", "in the software without restriction "),
    ("ncsa", "associated documentation files the software to ", "deal", "with the software without restriction "),
    ("agpl", "version must prominently offer all users ", "interacting", "with it remotely through a computer network "),
    ("epl", "distribution of the program constitutes recipient s ", "acceptance", "of this agreement "),
    ("mpl", "this source code form is ", "incompatible", "with secondary licenses "),
    ("busl", "create derivative works redistribute and make non ", "production", "use of the licensed work "),
    ("sspl", "a modified version available to third parties as a ", "service", "you must make the service source code available "),
    ("json", "the software shall be used for good not ", "evil", ""),
    ("beerware", "stuff is worth it you can buy me a ", "beer", "in return "),
    ("openssl", "by the openssl project for use in the openssl ", "toolkit", ""),
    ("vim", "there are no restrictions on distributing ", "unmodified", "copies of vim "),
    ("ofl", "in original or modified versions may be ", "sold", "by itself "),
    ("cecill", "a free software license agreement that is the ", "result", "of discussions between its authors "),
]

# Words that grant something: before "under" or "by", they lead up to a name without the word "license".
GRANTS = "licen[sc]ed|released|distributed|published|available|provided|covered"

# How a statement leads up to the name and what must follow it, from the strongest form to the weakest.
FORMS = [
    (4, r"(?<![^ ])spdx license identifier $", ""),
    (3, rf"(?<![^ ])({GRANTS}) (under|by) ((the|a) )?(terms of )?(the )?$", "(public )?(licen[sc]e )?"),
    (2, r"(?<![^ ])(subject to|governed by|under) ((the|a) )?(terms of )?(the )?$", "(public )?licen[sc]e "),
    (1, "$", "(public )?licen[sc]e "),
]

# A version may follow any name.
VERSION = r"((version |v)?\d+ (\d+ )?)?(or later )?"

# Words of context before and after a license's first word.
BEFORE, AFTER = 10, 14


def signature_rules(spark: SparkSession) -> DataFrame:
    """A rule for each form of each name and for each sentence: ``label``, ``priority``, ``word``, ``lead`` and ``tail``."""
    rules = [
        (label, priority, word, lead, f"^{word} {rest}{VERSION}{needed}{VERSION}")
        for label, word, rest in NAMES
        for priority, lead, needed in FORMS
    ]
    rules += [(label, FORMS[0][0], word, f"(?<![^ ]){lead}$", f"^{word} {rest}") for label, lead, word, rest in SENTENCES]
    return spark.createDataFrame(rules, "label string, priority int, word string, lead string, tail string")


def _may_hold_license(text: Column) -> Column:
    """Whether a text has words without which no rule can match.

    Names need a form of "license", a grant before "under" or "by", or an SPDX tag. A
    sentence needs its rare word and the two longest others.
    """
    gap = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

    def held(lowered: Column) -> Column:
        found = lowered.contains("licen") | lowered.contains("spdx")
        for _, lead, word, rest in SENTENCES:
            always = re.sub(r"\([^)]*\)\?", " ", f"{lead} {rest}").split()
            if any("licen" in other for other in always):
                continue
            whole = lowered.contains(word)
            for other in sorted(always, key=len)[-2:]:
                whole &= lowered.contains(other)
            found |= whole
        return found | lowered.rlike(f"({GRANTS}){gap}(under|by)")

    # As the only element of an array, the text is put in lower case once for all conditions.
    return F.exists(F.array(F.lower(text)), held)


def _phrase_starts() -> Column:
    """Where any of the phrases begins, as structs of ``start`` and ``label``."""
    found = []
    for phrase, label in PHRASES.items():
        fits = " and ".join(f"get(words, i + {k}) = '{word}'" for k, word in enumerate(phrase.split()))
        found.append(
            f"transform(filter(sequence(0, size(words) - 1), i -> {fits}), i -> struct(i as start, '{label}' as label))"
        )
    return F.expr(f"concat({', '.join(found)})")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(texts: DataFrame) -> DataFrame:
    """Finds of the signature rules, without those that lie inside a better one."""
    rules = signature_rules(texts.sparkSession)
    names = ", ".join(f"'{w}'" for w in dict.fromkeys([n[1] for n in NAMES] + [s[2] for s in SENTENCES]))
    anchors = F.expr(
        f"transform(filter(sequence(0, size(words) - 1), i -> words[i] in ({names})), i -> struct(i as at, words[i] as word,"
        f" concat(array_join(slice(words, greatest(i - {BEFORE}, 0) + 1, least(i, {BEFORE})), ' '), if(i > 0, ' ', '')) as before,"
        f" concat(array_join(slice(words, i + 1, {AFTER}), ' '), ' ') as after))"
    )
    lead = F.expr("regexp_extract(before, lead, 0)")
    tail = F.expr("regexp_extract(after, tail, 0)")
    found = (
        texts.select("row_key", F.explode(anchors).alias("anchor"))
        .select("row_key", "anchor.*")
        .join(F.broadcast(rules), "word")
        .where("before rlike lead and after rlike tail")
        .select(
            "row_key",
            "label",
            "priority",
            (F.col("at") - _spaces(lead)).alias("start"),
            (F.col("at") + _spaces(tail)).alias("end"),
        )
        .distinct()
    )
    earlier = (
        Window.partitionBy("row_key")
        .orderBy("start", F.desc("end"), F.desc("priority"), "label")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = F.lit(False)
    for priority, _, _ in FORMS:
        reach = F.max(F.when(F.col("priority") >= priority, F.col("end"))).over(earlier)
        inside = F.when(F.col("priority") == priority, F.coalesce(reach >= F.col("end"), F.lit(False))).otherwise(inside)
    return found.withColumn("inside", inside).where("not inside").drop("inside")


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """License statements of every document.

    Returns the id column, ``n_words``, ``places`` (start and label of each plain
    phrase, by word), ``finds`` (label, priority, start and end of the signature
    rules' finds) and ``score``, the share of words inside finds. A null or
    empty text has no words and a score of 0. Repeated rows give equal results.
    Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("row_key"), F.coalesce(text, F.lit("")).alias("text")
    )
    named = _may_hold_license(F.col("text"))
    texts = rows.where(named).select(
        "row_key", F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0)).alias("words")
    ).where("size(words) > 0")
    finds = _detections(texts).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "label", "priority"))).alias("finds"),
        F.sum(F.col("end") - F.col("start")).alias("covered"),
    )
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))
    counted = rows.select(
        "id",
        "row_key",
        F.regexp_count("text", F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
        F.when(named, words).alias("words"),
    ).select("id", "row_key", "n_words", F.when(F.size("words") > 0, _phrase_starts()).alias("places"))
    score = F.when(F.col("covered") > 0, F.least(F.col("covered") / F.col("n_words"), F.lit(1.0))).otherwise(0.0)
    return counted.join(finds, "row_key", "left").select(
        F.col("id").alias(id_column), "n_words", "places", "finds", score.alias("score")
    )
