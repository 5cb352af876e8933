"""Fill-in-middle examples: a text is cut in three, and its middle is moved to the end.

The cuts and the form follow from a hash of the document's key, so a rerun makes the
same examples.  Inside a task everything is Arrow: the texts of a batch become lists of
characters, each character gets its ordinal within its text and from that its role, and
the characters of each role are joined again.  A long text passes through in portions.

Defined results: a null text counts as empty.  An empty text, or one that holds a marker
itself, stays plain, so every output can be turned back into its text.  A null key cuts
like an empty one.  The result lies in one struct column, whatever the other columns' names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PORTION = 1 << 20
"""Bytes cut into characters at once."""


def portions(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, pa.ListArray]]:
    """Lists of characters for about ``PORTION`` bytes at a time.

    With each go the number of its first text, and per list how many characters of
    the text came in earlier portions.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at, stop, earlier, last = int(offsets[0]), int(offsets[-1]), 0, -1
    while at < stop:
        end = min(stop, at + PORTION)
        while end < stop and data[end] & 0xC0 == 0x80:
            end += 1
        starts = np.flatnonzero((data[at:end] & 0xC0) != 0x80).astype(np.int32)
        first, behind = np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, end, "left")
        letters = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, np.int32(end - at))), pa.py_buffer(data[at:end]))
        lists = np.searchsorted(starts, np.clip(offsets[first : behind + 1], at, end) - at).astype(np.int32)
        before = np.zeros(behind - first, np.int64)
        before[0] = earlier if first == last else 0
        yield int(first), before, pa.ListArray.from_arrays(pa.array(lists), letters)
        earlier, last, at = int(before[-1] + lists[-1] - lists[-2]), behind - 1, end


def joined(of: np.ndarray, pieces: pa.Array, n: int) -> pa.Array:
    """``n`` strings, each from those of ``pieces`` whose ``of`` is its number; ``of`` rises."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pieces), "")


def three_parts(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Each text up to character ``first``, from there to ``second``, and the rest."""
    found: list[list[pa.Array]] = [[], [], []]
    of = [np.zeros(0, np.int64)]
    for start, before, lists in portions(texts):
        letters, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        ordinal = np.arange(len(letters)) - lists.offsets.to_numpy()[parent] + before[parent]
        role = (ordinal >= first[start + parent]).astype(np.int8) + (ordinal >= second[start + parent])
        for r in range(3):
            chosen = role == r
            found[r].append(joined(parent[chosen], letters.filter(pa.array(chosen)), len(lists)))
        of.append(start + np.arange(len(lists)))
    whole = np.concatenate(of)
    return [joined(whole, pa.concat_arrays([pa.array([], pa.string()), *pieces]), len(texts)) for pieces in found]


@F.arrow_udf(StringType())
def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    """The texts with markers and the middle last; those of the plain form as they are."""
    texts = texts.cast(pa.string())
    prefix, middle, suffix = three_parts(texts, first.to_numpy(), second.to_numpy())
    prefix_first = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    suffix_first = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    return pc.if_else(pc.equal(form, "plain"), texts, pc.if_else(pc.equal(form, "spm"), suffix_first, prefix_first))


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, into: str = "example") -> DataFrame:
    """``documents`` with a struct ``into`` of n, form, prefix_chars, middle_chars and output; no shuffle.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    n = F.length(whole).cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [F.pmod(x, n + 1) for x in h[:2]]
    marked = (n == 0) | F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = F.when(marked | (h[2] % 100 >= 100 - PLAIN_PERCENT), "plain").when(h[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    first, second, moved = F.least(*cuts), F.greatest(*cuts), form != "plain"
    return documents.withColumn(
        into,
        F.struct(
            n.alias("n"),
            form.alias("form"),
            F.when(moved, first).alias("prefix_chars"),
            F.when(moved, second - first).alias("middle_chars"),
            rearranged(whole, first, second, form).alias("output"),
        ),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        rest = F.substring(output, 4, 2**31 - 1)
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + 4)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + 4)

    prefix, suffix, middle = parts(SUFFIX)
    last, start, between = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(start, between, last)).otherwise(output)


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n, form, the parts' lengths and digests of the output and the restored text for every row of ``documents``."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "example.*")
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
