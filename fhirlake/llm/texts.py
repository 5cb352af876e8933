"""Helpers for jobs that walk whole texts inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

BATCH_ROWS = 1_000
"""Texts that pass to a Python worker at once; they may be long."""

PORTION = 1 << 20
"""Characters handled at once, so that a very long text needs no more memory than a short one."""

WORD = r"[^\x20\x09-\x0D]+"
"""A word is a run of anything but ASCII white space."""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a public tokenizer, in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents`` as they are; the session then hands texts to Python workers in small batches."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return documents


def portions(text: str, size: int = PORTION) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only in front of a space between two words.

    A run without such a space stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and not (text[cut - 1].isalnum() and text[cut + 1 : cut + 2].isalnum()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def grouped(texts: Iterable[str | None], size: int = PORTION) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``size`` characters; null counts as empty."""
    held: list[str] = []
    chars = 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held


def portioned(texts: list[str], size: int = PORTION) -> Iterator[list[tuple[int, str]]]:
    """Portions of ``texts`` with their text's position, in lists of about ``size`` characters."""
    held: list[tuple[int, str]] = []
    chars = 0
    for of, text in enumerate(texts):
        for portion in portions(text, size):
            held.append((of, portion))
            chars += len(portion)
            if chars >= size:
                yield held
                held, chars = [], 0
    if held:
        yield held
