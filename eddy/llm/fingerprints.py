"""Document fingerprints: a Merkle tree over phrases, paragraphs and sections.

Leaves are short hashes of phrases. A line is a paragraph, blank lines part
sections, and the root is a digest of the section digests, which are digests of
their paragraphs' digests. Equal roots mean equal texts; where roots differ, the
branches that differ say which paragraphs were edited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A phrase ends after a mark and a space, or after 32 characters.
PHRASE = r"(?s).{1,32}?(?:(?<=[.,;:!?|] )|$)|.{1,32}"
_HEX = 8


def fingerprint(text: Column) -> Column:
    """``root:sections``; a null text counts as empty.

    Sections are separated by ``/``, paragraphs by ``;`` and the eight digits of
    each phrase by ``,``.
    """
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    paragraphs = lambda section: F.split(section, "\n")
    digest = lambda parts: F.sha2(F.array_join(parts, ""), 256)
    root = digest(F.transform(sections, lambda s: digest(F.transform(paragraphs(s), lambda p: F.sha2(p, 256)))))
    leaf = lambda phrase: F.substring(F.hex(F.xxhash64(phrase)), 1, _HEX)
    leaves = lambda p: F.array_join(F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), leaf), ",")
    branches = F.array_join(F.transform(sections, lambda s: F.array_join(F.transform(paragraphs(s), leaves), ";")), "/")
    return F.concat(root, F.lit(":"), branches)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.substring_index(print_, ":", -1), "[/;,]"), lambda x: x != ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct phrases two fingerprints have in common, of those of the larger; 1 for equal roots."""
    x, y = _leaves(a), _leaves(b)
    most = F.greatest(F.size(x), F.size(y), F.lit(1))
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(same, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / most)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``b`` that ``a`` doesn't have."""
    branches = lambda p: F.split(F.substring_index(p, ":", -1), "[/;]")
    numbered = F.transform(branches(b), lambda p, i: F.when(~F.array_contains(branches(a), p), i))
    return F.array_compact(numbered)


def compare_versions(texts: DataFrame, versions: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Fingerprints of ``text`` and of other versions of it.

    ``versions`` maps the column of each version to a name; the result has
    ``doc_id``, ``n_chars`` and ``fingerprint`` of the text, and for each version
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to the text. A null
    counts as an empty text; two empty texts are equal. Repeated rows stay;
    of the other columns those in ``keep`` stay.
    """
    prints = texts.select(
        "doc_id", *keep, F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint"),
        *[fingerprint(F.col(c)).alias(f"{name}_fingerprint") for c, name in versions.items()],
    )
    return prints.select("*", *[likeness(F.col("fingerprint"), F.col(f"{n}_fingerprint")).alias(f"near_{n}") for n in versions.values()])
