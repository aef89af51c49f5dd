"""Replace PII in text with format-preserving pseudonyms.

Card numbers, IBANs, Social Security numbers, phone numbers, IP addresses, email addresses and
dates are validated and then permuted under a secret key. The mapping is deterministic and
one-to-one across all documents, and needs no shuffle or lookup table.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from tallyhouse.llm.feistel import FeistelPermutation
from tallyhouse.llm.personal_formats import PII_FORMATS, PiiFormat
from tallyhouse.llm.tasks import make_text_udf

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)

# Every PII format contains one of these characters, and none spans multiple lines.
_PII_PREFILTER_PATTERN = re.compile("[0-9@]")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, an array of ``(kind, start, end)`` spans.

    Positions are zero-based code point offsets into the new text. Matches that fail validation,
    such as a long number with a wrong check digit or 30 February, are not treated as PII. They are
    left unchanged, as is all other text, regardless of document length.

    Null or empty text is unchanged and has no pseudonyms. Duplicate rows get identical results. All
    rows and other columns are preserved, except that an existing ``pseudonyms`` column is replaced.
    """
    return _rewrite_documents(docs, FeistelPermutation(key), kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and kinds.

    All values are restored, but a date may have different zero padding or its month spelled out.
    """
    return _rewrite_documents(docs, FeistelPermutation(key, inverse=True), kinds).drop(
        "pseudonyms"
    )


def rewrite_text(
    text: str,
    permutation: FeistelPermutation,
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and each replacement's ``(kind, start, end)`` in it."""
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(
        _iter_replacements(text, permutation, formats)
    ):
        parts += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _rewrite_documents(
    docs: DataFrame, permutation: FeistelPermutation, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - PII_KINDS:
        raise ValueError(
            f"Unknown kinds {sorted(unknown)}; choose from {sorted(PII_KINDS)}"
        )
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]
    rewrite_udf = make_text_udf(
        lambda text: rewrite_text(text, permutation, formats), _REWRITE_RESULT_TYPE
    )
    # Prefilter in the JVM so that texts that cannot contain PII are never sent to Python.
    candidate_text = when(
        col("text").rlike(_PII_PREFILTER_PATTERN.pattern), col("text")
    )
    result = col("pseudonyms")
    return docs.withColumn("pseudonyms", rewrite_udf(candidate_text)).withColumns(
        {
            "text": when(size(result["spans"]) > 0, result["text"]).otherwise(
                col("text")
            ),
            "pseudonyms": result["spans"],
        }
    )


def _iter_replacements(
    text: str, permutation: FeistelPermutation, formats: Sequence[PiiFormat]
) -> Iterator[tuple[int, int, str, str]]:
    offset = 0
    for line in text.split("\n"):
        for pii_format in formats if _PII_PREFILTER_PATTERN.search(line) else ():
            # Mask each matched value so that later formats cannot produce overlapping matches.
            masked_parts, prev_end = [], 0
            for start, end, pseudonym in _iter_valid_matches(
                line, pii_format, permutation
            ):
                yield offset + start, offset + end, pii_format.kind, pseudonym
                masked_parts.append(line[prev_end:start].ljust(end - prev_end, "\0"))
                prev_end = end
            line = "".join([*masked_parts, line[prev_end:]])
        offset += len(line) + 1


def _iter_valid_matches(
    line: str, pii_format: PiiFormat, permutation: FeistelPermutation
) -> Iterator[tuple[int, int, str]]:
    position = 0
    while match := pii_format.pattern.search(line, position):
        # An invalid match may overlap a valid one that begins later.
        position = match.start() + 1
        if pseudonym := pii_format.pseudonym(match, permutation):
            position = match.end()
            yield *match.span(), pseudonym
