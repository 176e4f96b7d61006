"""Allow or block URLs: by rules where one fits, else by their characters.

URLs that the rules allow or block teach two Markov models over characters. They count contexts of
up to four characters, each falling back on the next shorter one where it is rare.
An unruled URL is judged by the difference of its log-likelihoods, divided by
its length, against a cut-off calibrated on the ruled URLs: halfway between the
typical scores of both kinds, or lower if that would block too many allowed ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.columns import lower_ascii
from lendwise.session import materialize

# Characters of the models. All others count as ~; ^ pads the front and $ ends a URL.
ALPHABET = "^$~0123456789abcdefghijklmnopqrstuvwxyz/.-_%"

# Longest sequence that is counted: a character with its context.
LONGEST = 5

# Strength with which a longer context falls back on the next shorter one.
BACKOFF = 4.0

# Share of the allowed URLs that the cut-off may block.
FALSE_BLOCKS = 0.01


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct of ``rule`` and ``verdict``; null if none does.

    A rule names a host with its subdomains and how the path begins, such as
    ``example.org/en/``.
    """
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(urls: DataFrame) -> DataFrame:
    """One row for each character of host and path, in ``gram`` with the four before it."""
    plain = F.regexp_replace(F.lower(F.concat("host", "path")), "[^0-9a-z/.\\-_%]", "~")
    padded = F.concat(F.lit("^" * (LONGEST - 1)), plain, F.lit("$"))
    grams = F.expr(f"transform(sequence(1, length(padded) - {LONGEST - 1}), i -> substring(padded, i, {LONGEST}))")
    return urls.withColumn("padded", padded).select(*urls.columns, F.posexplode(grams).alias("position", "gram"))


def _log_ratios(counts: DataFrame, grams: DataFrame) -> DataFrame:
    """Log of allowed over blocked likelihood of the last character of each ``gram``.

    ``counts`` says how often each gram stands in allowed and in blocked URLs. A
    character is looked up with every length of context, and so is the context alone.
    """
    sums = [F.sum(v).alias(v) for v in ("allow", "block")]
    sizes = F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size")
    ends = counts.select("*", sizes).select("size", F.expr("right(gram, size)").alias("part"), "allow", "block")
    ends = ends.groupBy("size", "part").agg(*sums)
    contexts = ends.groupBy("size", F.expr("left(part, size - 1)").alias("part")).agg(*sums)
    known = ends.withColumn("kind", F.lit("own")).unionByName(contexts.withColumn("kind", F.lit("context")))
    wanted = grams.select("gram", sizes).select(
        "gram", "size", F.expr("stack(2, 'own', right(gram, size), 'context', left(right(gram, size), size - 1)) as (kind, part)")
    )
    found = wanted.join(known, ["size", "kind", "part"], "left")
    numbers = {
        f"{kind}{size}_{verdict}": F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("size") == size), F.col(verdict))), F.lit(0))
        for kind in ("own", "context")
        for size in range(1, LONGEST + 1)
        for verdict in ("allow", "block")
    }
    table = found.groupBy("gram").agg(*[n.alias(name) for name, n in numbers.items()])

    def likelihood(verdict: str) -> Column:
        chance = (F.col(f"own1_{verdict}") + 1) / (F.col(f"context1_{verdict}") + len(ALPHABET))
        for size in range(2, LONGEST + 1):
            chance = (F.col(f"own{size}_{verdict}") + BACKOFF * chance) / (F.col(f"context{size}_{verdict}") + BACKOFF)
        return chance

    return table.select("gram", F.log(likelihood("allow") / likelihood("block")).alias("log_ratio"))


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_column: str = "page_id", url: str = "url"
) -> DataFrame:
    """Judge every URL: its rule's verdict, or that of the character models.

    ``rules`` pairs a rule with ``allow`` or ``block``. Returns the id column,
    ``url``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score``, the
    mean log ratio per character. A null URL, or one without ``://``, has an empty
    host and path. Without URLs of both kinds to learn from, the models can't
    tell and allow. Repeated rows are each returned. Other columns are ignored.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"))
    urls = urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("match.verdict")
    ruled = urls.where("match is not null").select("host", "path", verdict.alias("verdict"))
    counts = _characters(ruled).groupBy("gram").agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")])
    counts = materialize(counts, "url-models")
    grams = _characters(urls.select("host", "path")).select("gram").distinct()
    ratios = materialize(_log_ratios(counts, grams), "url-models")
    # Equal rows are scored together; their count brings them back.
    scored = materialize(
        _characters(urls)
        .join(ratios, "gram")
        .groupBy("id", "url", "host", "path", "match")
        .agg(F.avg("log_ratio").alias("score"), F.count_if(F.col("position") == 0).alias("copies")),
        "url-scores",
    )
    allowed, blocked = (F.when(verdict == v, F.col("score")) for v in ("allow", "block"))
    low, typical, bad = scored.agg(
        F.percentile_approx(allowed, FALSE_BLOCKS, 10_000), F.percentile_approx(allowed, 0.5), F.percentile_approx(blocked, 0.5)
    ).first()
    cutoff = float("-inf") if low is None or bad is None else min(low, (typical + bad) / 2)
    guess = F.when(F.col("score") >= F.lit(cutoff), "allow").otherwise("block")
    return scored.select(
        F.col("id").alias(id_column),
        "url",
        "host",
        "path",
        "match.rule",
        F.coalesce(verdict, guess).alias("verdict"),
        "score",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
    ).drop("copy")
