"""Count tokens by field and section, encoding each document once.

The fields of a document are joined by line feeds and encoded as a whole, as a
model would read them. Each token covers a span of bytes, which is matched with
the spans of the fields' sections (their lines). A token that crosses a border
counts where ``crossing`` says.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.encoders import ByteEncoder, once_per_worker
from lendwise.llm.text import line_spans, text_bytes, with_text_column

# Which section gets a token that lies in several: that of its first byte, or of its last.
CROSSING_RULES = ("first", "last")

COUNTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_crossing", T.LongType()),
        T.StructField("section_tokens", T.ArrayType(T.IntegerType())),
    ]
)


def _counts(ranks: bytes, crossing: str) -> Callable[[pa.Array], pa.Array]:
    def compute(texts: pa.Array) -> pa.Array:
        encoder = once_per_worker(f"bytes_{zlib.crc32(ranks)}", lambda: ByteEncoder(ranks))
        data, offsets = text_bytes(texts)
        ends = [encoder.spans(text) if text else np.zeros(0, np.int64) for text in texts.to_pylist()]
        first = np.append(0, np.cumsum([len(e) for e in ends]))
        ends = np.concatenate([np.zeros(0, np.int64), *ends]) + np.repeat(offsets[:-1], np.diff(first))
        starts = np.append(0, ends[:-1])[: len(ends)]
        # A section reaches up to the next one, its line feed included.
        sections, _, first_section = line_spans(data, offsets)
        full = sections < len(data)  # the last documents may be empty
        begin = np.searchsorted(sections[full], starts, side="right") - 1
        last = np.searchsorted(sections[full], ends - 1, side="right") - 1
        tokens = np.bincount(begin if crossing == "first" else last, minlength=len(sections))
        crossed = np.append(0, np.cumsum(begin != last))[first]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(first), pa.int64()),
                pa.array(np.diff(crossed), pa.int64()),
                pa.ListArray.from_arrays(pa.array(first_section, pa.int32()), pa.array(tokens, pa.int32())),
            ],
            COUNTS.names,
        )

    return compute


def count_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    fields: Sequence[str] = ("text",),
    ranks_path: str | None = None,
    crossing: str = "first",
) -> DataFrame:
    """Tokens of every document, by the lines of its fields.

    ``ranks_path`` names a byte-level vocabulary, by default ``byte_bpe_50k.tiktoken``
    in the folder named by ``TOKENIZER_DIR``.

    Returns per row: the id column, ``n_tokens``, ``n_crossing`` (tokens that lie in
    several sections) and ``sections``, an array of ``field``, ``section`` (from 0 in each
    field) and ``tokens``, which add up to ``n_tokens``. A null field is empty and has
    one section without text. Repeated rows are counted each. Other columns are ignored.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    texts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    breaks = [F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) for t in texts]
    rows = docs.select(
        F.col(id_column).alias("id"), F.array(*[b + 1 for b in breaks]).alias("lines"), F.concat_ws("\n", *texts).alias("text")
    )
    counted = with_text_column(rows, "counts", COUNTS, _counts(ranks, crossing), keep_text=False)
    names = F.flatten(
        F.array(
            *[
                F.expr(f"transform(sequence(0, lines[{k}] - 1), s -> named_struct('field', '{field}', 'section', s))")
                for k, field in enumerate(fields)
            ]
        )
    )
    sections = F.zip_with(
        names,
        "counts.section_tokens",
        lambda name, tokens: F.struct(name["field"].alias("field"), name["section"].alias("section"), tokens.alias("tokens")),
    )
    return counted.select(F.col("id").alias(id_column), "counts.n_tokens", "counts.n_crossing", sections.alias("sections"))
