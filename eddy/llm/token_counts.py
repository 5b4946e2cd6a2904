"""Token counts per section: whole documents are encoded once and tokens attributed by position.

Encoding each section by itself would change tokens at the borders and cost a
tokenizer call per section. Instead every token keeps the bytes it covers in the
whole text, and an interval join with the sections' bytes says where it belongs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.texts import Texts, pieces, worker_state
from eddy.llm.tokens import encode_texts, load_tokenizer
from eddy.sources.tables import read_table

SECTION_END = "\n"


def _token_bytes(path: str) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for."""
    sizes = worker_state().setdefault("token_bytes", {})
    if path not in sizes:
        vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
        sizes[path] = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            sizes[path][i] = len(token)  # byte-level vocabularies write each byte as one character
    return sizes[path]


def owners(start: np.ndarray, end: np.ndarray, section: np.ndarray) -> np.ndarray:
    """The section that holds most of each token's bytes, the earlier one on a tie.

    Tokens are byte ranges; ``section`` has the first byte of each section, in order.
    """
    first = np.searchsorted(section, start, side="right") - 1
    last = np.searchsorted(section, end - 1, side="right") - 1
    best, most = first.copy(), np.minimum(end, np.append(section, np.iinfo(np.int64).max)[first + 1]) - start
    for k in range(1, int((last - first).max(initial=0)) + 1):
        over = np.flatnonzero(first + k <= last)
        at = first[over] + k
        held = np.minimum(end[over], np.append(section, np.iinfo(np.int64).max)[at + 1]) - section[at]
        more = held > most[over]
        best[over[more]], most[over[more]] = at[more], held[more]
    return best


def count_section_tokens(docs: DataFrame, tokenizer_path: str, *, section_end: str = SECTION_END) -> DataFrame:
    """One row per section of each text: ``section`` (from 0), ``n_chars`` and ``n_tokens``.

    A section ends with the character ``section_end`` (one byte), which belongs
    to it, or with the text. Each token counts once, in the section that holds
    most of its bytes, so a text's counts add up to its total, which
    ``doc_tokens`` repeats. A null or empty text has one empty section. Repeated
    rows are counted each; other columns are ignored. ``tokenizer_path`` names a
    byte-level vocabulary.
    """
    separator = ord(section_end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            texts = Texts.of(part.column("text"))
            ids, lengths = encode_texts(part.column("text").fill_null("").to_pylist(), tokenizer_path)
            size = _token_bytes(tokenizer_path)[ids]
            end = np.cumsum(size)
            after = np.flatnonzero(texts.data == separator) + 1
            # An empty text's section shares its first byte with the next text's; both stay.
            inner = after[~np.isin(after, texts.starts)]
            section = np.sort(np.concatenate([texts.starts[:-1], inner]), kind="stable")
            text = np.repeat(np.arange(len(texts)), 1 + np.diff(np.searchsorted(inner, texts.starts)))
            tokens = np.bincount(owners(end - size, end, section), minlength=len(section))
            first_char = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
            bounds = np.append(section, len(texts.data))
            number = np.arange(len(section)) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(number), pa.array(np.diff(first_char[bounds])),
                 pa.array(tokens), pa.array(lengths[text])],
                ["doc_id", "section", "n_chars", "n_tokens", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, section long, n_chars long, n_tokens long, doc_tokens long"
    )


def document_line_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_section_tokens(read_table(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json")
