"""Link documents whose sets of word shingles are nearly equal.

A chosen-path set similarity join. Every set has minwise tokens: for each of
many hash functions, the one with the smallest hash. In a tree, sets branch by
tokens that the node selects, so two sets stay together with a chance equal to
their similarity; nodes that have become small are compared exhaustively.
Independent trees are repeated until a similar pair meets almost surely.

The first branching is a shuffle; a node that would be too large for one task
branches again on the cluster, and tasks finish the rest of their nodes'
subtrees on arrays. What the tokens suggest is confirmed on the full sets.
Equal sets count as one throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.components import connected_components
from lendwise.llm.text import (
    lower_ascii,
    mix,
    owners,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
    with_text_column,
    word_spans,
)
from lendwise.session import materialize

TOKENS = 64  # minwise tokens of a set
FIRST_BRANCHES = 13  # independent trees
LEAF = 2048  # nodes up to this size are compared exhaustively
LEVELS = 24  # branchings after the first
NODE_ROWS = 100_000  # larger nodes branch again before they go to a task


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 50-bit hashes, and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    window = whole_windows(first, size)
    hashes, document = [window_hashes(words, size)[window]], [owners(first)[window]]
    for k in range(1, size):  # fewer words: all of them are one shingle
        short = np.flatnonzero(np.diff(first) == k)
        own = words[(first[short][:, None] + np.arange(k)).ravel()]
        hashes.append(mix(window_hashes(own, k)[::k] + np.uint64(k)))
        document.append(short)
    keys = np.concatenate(document).astype(np.uint64) << np.uint64(50)
    keys |= np.concatenate(hashes) >> np.uint64(14)
    keys = np.unique(keys)
    bounds = np.arange(len(offsets), dtype=np.uint64) << np.uint64(50)
    return keys & np.uint64((1 << 50) - 1), np.searchsorted(keys, bounds)


def _binaries(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))])


def _fingerprints(size: int) -> Callable[[pa.Array], pa.Array]:
    def compute(texts: pa.Array) -> pa.Array:
        shingles, first = shingle_sets(texts, size)
        count = np.diff(first)
        full = count > 0
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
        key = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
        tokens = np.zeros((len(count), TOKENS), np.uint16)
        if full.any():
            spread = (mix(shingles ^ np.uint64(0x5BD1E995)) >> np.uint64(32)).astype(np.uint32)
            cuts = first[:-1][full]
            for k in range(TOKENS):
                turned = (spread ^ np.uint32((0x85EBCA6B * (k + 1)) & 0xFFFFFFFF)) * np.uint32(
                    (0x9E3779B1 * (2 * k + 1)) & 0xFFFFFFFF
                )
                turned ^= turned >> np.uint32(15)
                least = np.minimum.reduceat(turned * np.uint32(0x2C1B3C6D), cuts)
                tokens[full, k] = mix(least.astype(np.uint64)) >> np.uint64(48)
        return pa.StructArray.from_arrays(
            [pa.array(count, pa.int64()), pa.array(key), _binaries(tokens)], ["size", "key", "tokens"]
        )

    return compute


def _token_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _next_node(node: np.ndarray, token: np.ndarray, pick: int) -> np.ndarray:
    return mix(node ^ (token.astype(np.uint64) + np.uint64((pick + 1) << 20)))


def _descend(at: np.ndarray, node: np.ndarray, tokens: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and nodes one level down: each set goes to the child under the token that its node selects.

    Every node selects for itself, so a pair that parts in one tree can stay
    together in the others. Of ``mixed`` nodes, every fourth selects a second token: of a pair that is
    80% alike, as many copies stay together as part, however deep the tree. Where most sets are
    about as alike as that, they are linked anyway, and more copies would only add work.
    """
    choice = mix(node ^ np.uint64(0x27D4EB2F))
    column = (choice >> np.uint64(8)).astype(np.int64) % TOKENS
    twice = mixed & ((choice & np.uint64(3)) == 0)
    parents = np.append(at, at[twice])
    second = tokens[at[twice], (column[twice] + 1) % TOKENS]
    return parents, np.append(_next_node(node, tokens[at, column], 0), _next_node(node[twice], second, 1))


def _roots(with_tokens: bool) -> Callable:
    """Send each set to its first node in every tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _token_rows(batch.column("tokens"))
            for tree in range(FIRST_BRANCHES):
                node = _next_node(np.full(len(tokens), tree, np.uint64), tokens[:, tree], 0)
                columns = [pa.array(node.view(np.int64))]
                if with_tokens:
                    columns += [batch.column(c) for c in ("key", "size", "tokens")]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "key", "size", "tokens"][: len(columns)])

    return run


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each set of a node to the node's children."""
    for batch in batches:
        if not batch.num_rows:
            continue
        tokens = _token_rows(batch.column("tokens"))
        node = batch.column("node").to_numpy().view(np.uint64)
        at, node = _descend(np.arange(len(node)), node, tokens, batch.column("mixed").to_numpy(zero_copy_only=False))
        columns = [batch.column(c).take(pa.array(at)) for c in ("key", "size", "tokens")]
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *columns], names=["node", "key", "size", "tokens"])


def _agreement(tokens: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal tokens of each pair of sets, which estimates their similarity."""
    share = np.empty(len(a))
    for part in range(0, len(a), 100_000):
        share[part : part + 100_000] = (tokens[a[part : part + 100_000]] == tokens[b[part : part + 100_000]]).mean(axis=1)
    return share


def _least_agreement(percent: int, deviations: int) -> float:
    """The similarity wanted, plus or minus some deviations of its estimate."""
    share = percent / 100
    return share + deviations * (share * (1 - share) / TOKENS) ** 0.5


def _sizes_allow(sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])


def _alike(tokens: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs may reach the similarity: by the sizes for certain, by tokens almost surely."""
    able = _sizes_allow(sizes, a, b, percent)
    at = np.flatnonzero(able)
    able[at] = _agreement(tokens, a[at], b[at]) >= _least_agreement(percent, -4)
    return able


def _is_mixed(agreement: np.ndarray, level: int, percent: int) -> np.ndarray:
    """Whether a node's sets are less alike than wanted, on average; ``level`` tokens are equal by selection."""
    return (agreement * TOKENS - level) / (TOKENS - level) < _least_agreement(percent, -1)


def _leaf_groups(at, node, tokens, sizes, percent) -> tuple[np.ndarray, np.ndarray]:
    """Compare all sets of each small node; members of linked groups and their group's label."""
    left, right = [], []
    near, end = np.arange(len(node)), np.searchsorted(node, node, side="right")
    for step in range(1, LEAF):
        near = near[near + step < end[near]]
        if not len(near):
            break
        linked = near[_alike(tokens, sizes, at[near], at[near + step], percent)]
        left.append(linked)
        right.append(linked + step)
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(at))
    while (label[left] != label[right]).any():
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
    members = np.unique(np.concatenate([left, right]))
    return at[members], label[members]


def _similar_groups(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["key"].to_numpy()
        sizes = table["size"].to_numpy()
        tokens = _token_rows(table["tokens"])
        node = table["node"].to_numpy().view(np.uint64)
        at = np.arange(len(node))
        members, labels, used = [], [], 0

        def found(some: np.ndarray, label: np.ndarray) -> None:
            nonlocal used
            if len(some):
                members.append(some)
                labels.append(label + used)
                used += int(label.max()) + 1

        for level in range(LEVELS + 1):
            order = np.argsort(node, kind="stable")
            at, node = at[order], node[order]
            cuts = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(node)])
            count = np.diff(np.append(cuts, len(node)))
            lead, size = np.repeat(cuts, count), np.repeat(count, count)
            small = (size > 1) & (size <= LEAF)
            found(*_leaf_groups(at[small], node[small], tokens, sizes, percent))
            large = np.flatnonzero(size > LEAF)
            if not len(large):
                break
            # Large nodes also link to their first set, in groups of bounded size.
            able = _sizes_allow(sizes, at[lead[large]], at[large], percent)
            agree = _agreement(tokens, at[lead[large]], at[large])
            linked = large[able & (agree >= _least_agreement(percent, -4)) & (large != lead[large])]
            part = (linked - lead[linked]) // (LEAF - 1)
            _, label = np.unique(lead[linked] * len(keys) + part, return_inverse=True)
            leaders, first = np.unique(label, return_index=True)
            found(np.concatenate([at[linked], at[lead[linked[first]]]]), np.concatenate([label, leaders]))
            # Where all sets surely link to the first, the node has no more to tell.
            sure = able & (agree >= _least_agreement(percent, 2))
            open_nodes = np.zeros(len(node), bool)
            open_nodes[lead[large[~sure]]] = True
            # Neighbours tell how alike the node's sets are on average; one lead alone may be unusual.
            beside = np.where(large + 1 < lead[large] + size[large], large + 1, lead[large])
            average = np.bincount(lead[large], _agreement(tokens, at[large], at[beside]), minlength=len(node))[lead[large]] / size[large]
            going = open_nodes[lead[large]]
            mixed, large = _is_mixed(average, level + 1, percent)[going], large[going]
            at, node = _descend(at[large], node[large], tokens, mixed)
        members = np.concatenate([np.zeros(0, np.int64), *members])
        labels = np.concatenate([np.zeros(0, np.int64), *labels])
        order = np.lexsort((keys[members], labels))
        members, labels = keys[members][order], labels[order]
        fresh = np.append(True, (labels[1:] != labels[:-1]) | (members[1:] != members[:-1]))[: len(order)]
        members, labels = members[fresh], labels[fresh]
        cuts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])[: len(labels)])
        sums = np.append(np.uint64(0), np.cumsum(mix(members.view(np.uint64))))
        bounds = np.append(cuts, len(labels))
        names = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64) if len(cuts) else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(members))
        return pa.table({"name": pa.array(names), "keys": lists if len(cuts) else lists[:0]})

    return run


def _shingles(size: int) -> Callable[[pa.Array], pa.Array]:
    def compute(texts: pa.Array) -> pa.Array:
        shingles, first = shingle_sets(texts, size)
        offsets = pa.py_buffer((first * 8).astype(np.int64))
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, offsets, pa.py_buffer(shingles)]).cast(
            pa.binary()
        )

    return compute


def _links_in_group(sets: list[np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a group which belong together; ``label`` tells what is joined already.

    One set at a time is compared with all others. That is needed for every set
    outside the largest part only, since any two parts have such a set.
    """
    size = np.array([len(s) for s in sets])
    first = np.append(0, np.cumsum(size))
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), bool)
    links, waiting = [], np.ones(len(sets), bool)
    while len(todo := np.flatnonzero(waiting & (label != np.bincount(label).argmax()))):
        one = int(todo[0])
        waiting[one] = False
        own = shingle[first[one] : first[one + 1]]
        held[own] = True
        both = np.add.reduceat(held[shingle], first[:-1], dtype=np.int64)
        held[own] = False
        similar = np.flatnonzero((100 * both >= percent * (size + size[one] - both)) & (label != label[one]))
        for other in similar.tolist():
            if label[other] != label[one]:
                links.append((one, other))
                label[label == label[other]] = label[one]
    return links


def _confirmed_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Confirm on the full sets which members of each group are linked; pairs that are joined already are left out."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("name", "ascending"), ("key", "ascending")]).combine_chunks()
        names, keys = table["name"].to_numpy(), table["key"].to_numpy()
        sets = table["shingles"].chunk(0) if table["shingles"].num_chunks else table["shingles"]
        cuts = np.append(np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)]), len(names))
        links, above = [], {}

        def top(key: int) -> int:
            while (parent := above.get(key, key)) != key:
                above[key] = key = above.get(parent, parent)
            return key

        for begin, end in zip(cuts[:-1], cuts[1:]):
            own = keys[begin:end].tolist()
            _, label = np.unique([top(k) for k in own], return_inverse=True)
            if label.max() == 0:
                continue
            full = [np.frombuffer(sets[i].as_buffer(), np.uint64) for i in range(begin, end)]
            for a, b in _links_in_group(full, label, percent):
                links.append((own[a], own[b]))
                above[top(own[b])] = top(own[a])
        a, b = (np.array(x, np.int64) for x in (zip(*links) if links else ((), ())))
        return pa.table({"a": a, "b": b})

    return run


def _beside_lead(percent: int) -> Callable:
    """Whether each set may be similar to its node's lead, and whether it surely is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.concatenate([_token_rows(batch.column(c)) for c in ("tokens", "lead_tokens")])
            sizes = np.concatenate([batch.column(c).to_numpy() for c in ("size", "lead_size")])
            own = np.arange(batch.num_rows)
            able = _sizes_allow(sizes, own, own + len(own), percent)
            agree = _agreement(tokens, own, own + len(own))
            near, sure = (able & (agree >= _least_agreement(percent, deviations)) for deviations in (-4, 2))
            columns = [batch.column(c) for c in ("node", "name", "key", "lead")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(near), pa.array(sure), pa.array(agree)], names=["node", "name", "key", "lead", "near", "sure", "agree"]
            )

    return run


def _small_enough_nodes(sets: DataFrame, percent: int) -> tuple[DataFrame, list[DataFrame]]:
    """Sets at their trees' nodes, and groups found on the way as rows of ``name`` and ``key``.

    A node too large for one task branches further. Before that, its sets are
    grouped with one of them, the lead, in groups of bounded size. Where all
    surely link to the lead, the node has no more to tell.
    """
    nodes = sets.mapInArrow(_roots(True), "node long, key long, size long, tokens binary")
    plain = sets.mapInArrow(_roots(False), "node long")
    groups = []
    for level in range(LEVELS - 1):
        large = plain.groupBy("node").count().where(F.col("count") > NODE_ROWS)
        if large.isEmpty():
            break
        lead = F.min_by(F.struct("key", "size", "tokens"), F.xxhash64("node", "key"))
        leads = materialize(
            nodes.join(large, "node").groupBy("node").agg(lead.alias("lead"), F.first("count").alias("count")),
            "near-duplicates",
        )
        part = F.pmod("key", F.ceil(F.col("count") / (LEAF // 2)))
        beside = nodes.join(
            leads.select("node", "count", *[F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("key", "size", "tokens")]),
            "node",
        ).select("node", F.xxhash64("node", part).alias("name"), "key", F.col("lead_key").alias("lead"), "size", "tokens", "lead_size", "lead_tokens")
        beside = materialize(
            beside.mapInArrow(_beside_lead(percent), "node long, name long, key long, lead long, near boolean, sure boolean, agree double"),
            "near-duplicates",
        )
        linked = beside.where("near and key != lead")
        groups += [linked.select("name", "key"), linked.select("name", F.col("lead").alias("key")).distinct()]
        open_nodes = beside.groupBy("node").agg(F.bool_and("sure").alias("done"), F.avg("agree").alias("agree")).where("not done")
        floor = _least_agreement(percent, -1) * (TOKENS - level - 1) + level + 1
        open_nodes = open_nodes.select("node", (F.col("agree") * TOKENS < floor).alias("mixed"))
        nodes = materialize(
            nodes.join(leads, "node", "left_anti").union(
                nodes.join(open_nodes, "node").mapInArrow(_branch, nodes.schema)
            ),
            "near-duplicates",
        )
        plain = nodes.select("node")
    return nodes, groups


def link_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group documents that chains of near duplicates connect.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle_words``-word shingles (A-Z in lower case) is ``similarity`` or
    more, to a hundredth. A document with fewer words has one shingle of them
    all; without words, or with a null text, it has none and links to nothing.

    Returns one row per document: the id column, ``row_key`` (a hash of id and
    text), ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept`` (whether that
    is its own). Rows that repeat an id are judged each by its own text. A null
    id is its own component unless a linked document has an id; then it isn't
    kept. Other columns are ignored.
    """
    percent = round(100 * similarity)
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.col(text)).alias("row_key"), F.col(text).alias("text")
    )
    kind = T.StructType().add("size", "long").add("key", "long").add("tokens", "binary")
    prints = materialize(
        with_text_column(rows, "set", kind, _fingerprints(shingle_words), keep_text=False).select("id", "row_key", "set.*"),
        "near-duplicates",
    )
    sets = materialize(
        prints.where("size > 0")
        .groupBy("key")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("row_key", "size", "tokens")]),
        "near-duplicates",
    )
    nodes, lead_groups = _small_enough_nodes(sets, percent)
    groups = materialize(
        nodes
        .withColumn("bucket", F.pmod("node", F.lit(buckets)))
        .groupBy("bucket")
        .applyInArrow(_similar_groups(percent), "name long, keys array<long>")
        .dropDuplicates(["name"]),
        "near-duplicates",
    ).select("name", F.explode("keys").alias("key"))
    for more in lead_groups:
        groups = groups.union(more)
    wanted = groups.select("key").distinct().join(sets.select("key", "row_key"), "key")
    full = with_text_column(
        rows.select("row_key", "text").join(wanted, "row_key"), "shingles", T.BinaryType(), _shingles(shingle_words), keep_text=False
    )
    links = (
        groups.join(full.select("key", "shingles"), "key")
        .select("name", "key", "shingles", F.pmod("name", F.lit(buckets)).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(_confirmed_links(percent), "a long, b long")
    )
    parts = connected_components(links)
    ids = parts.join(sets.select(F.col("key").alias("node"), "id"), "node")
    least = ids.groupBy("component").agg(F.min("id").alias("least"))
    found = parts.join(least, "component").select(F.col("node").alias("key"), "least")
    own = sets.select("key", F.col("id").alias("own")).join(found, "key", "left")
    own = own.select("key", F.coalesce("least", "own").alias("least"))
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id"))
    return (
        prints.join(own, "key", "left")
        .select(
            F.col("id").alias(id_column), "row_key", F.col("size").alias("n_shingles"), component.alias("component_id")
        )
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
