"""Extract the main text of web pages by removing boilerplate shared across a host.

The tags and words of each shard of pages are concatenated into one token stream, whose suffix
array gives the number of distinct pages containing each long passage. These counts are aggregated
per host. Blocks covered by shared passages are dropped as boilerplate and unique text is kept.
`article_blocks` checks this classification against the page structure, and `layouts` detects
boilerplate notices within articles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lower, regexp_extract, struct
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.html_pages import Page, parse_page
from tallyhouse.llm.layouts import ProvisionalExtraction, classify_blocks_by_host
from tallyhouse.llm.page_shards import KeyIndices, Shard
from tallyhouse.llm.shard_counts import each_row, pack, read_totals, unpack, with_totals
from tallyhouse.llm.tasks import small_batches
from tallyhouse.operators.lookup import Lookup
from tallyhouse.workspace import materialize_with_metrics

_HOST_PATTERN = r"^\s*(?:[a-z][a-z\d+.-]*:)?(?://)?(?:[^/?#@]*@)?(\[[^]]*]|[^/?#:]*)"
_FOLDER_PATTERN = _HOST_PATTERN + r"[^/?#]*((?:/[^?#]*(?=/))?)"

# A page's kept token spans, and the fields of its `ProvisionalExtraction` if it has one.
_PageResult = tuple[list[tuple[int, int]], tuple | None]


def extract_main_text(
    pages: DataFrame,
    passage_tokens: int = 6,
    shard_pages: int = 200,
    shard_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row.

    Character references are decoded, and all words of the kept blocks are joined by single spaces
    in document order. A shared passage is at least ``passage_tokens`` tokens (tags and words) long.

    Pages are parsed once into a scratch table of shards, each limited to ``shard_pages`` pages and
    roughly ``shard_bytes`` bytes. Shards are only units of work: passages are counted across all
    pages of a host, so the output does not depend on the sharding. Pages are never truncated.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host are grouped together. A host's only page is classified by structure alone.
    Duplicate rows each produce a result. Other columns are ignored, and empty input yields no rows.
    """

    def classify_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            shard = _deserialize_shard(row)
            keys, key_indices = shard.places()
            results = _classify_pages(
                shard, key_indices, keys, read_totals(row["on_host"], len(keys))
            )
            extractions = [
                ProvisionalExtraction(*provisional)
                for _, provisional in results
                if provisional
            ]
            num_pairs = sum(
                len(extraction.traits) * len(extraction.passages)
                for extraction in extractions
            )
            yield pa.record_batch(
                {
                    "shard": [row["shard"]],
                    "pairs": [num_pairs],
                    "verdicts": [[pack(results)]],
                }
            )

    def count_shard_pairs(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        return _count_pairs(unpack(row["verdicts"][0].as_py()))[:2]

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            results = unpack(row["verdicts"][0].as_py())
            keys, _, pair_indices = _count_pairs(results)
            texts = _texts(
                _deserialize_shard(row),
                results,
                pair_indices,
                read_totals(row["in_layout"], len(keys)),
            )
            id_batch = pa.RecordBatch.from_struct_array(row["names"].values)
            yield id_batch.append_column("text", pa.array(texts, pa.string()))

    with small_batches(pages.sparkSession):
        shards_df, num_tokens = _build_shard_table(
            pages, passage_tokens, shard_pages, shard_bytes
        )
        host_counts_df = with_totals(
            shards_df,
            "on_host",
            lambda row: _deserialize_shard(row).counts(),
            num_tokens,
        )
        classified_df, metrics = materialize_with_metrics(
            host_counts_df.mapInArrow(
                classify_shards, "shard long, pairs long, verdicts array<binary>"
            ),
            pairs=F.sum("pairs"),
        )
        classified_df = with_totals(
            classified_df, "in_layout", count_shard_pairs, metrics["pairs"] or 0
        )
        shards_df = Lookup(classified_df, ["shard"]).attach(shards_df)
    return shards_df.mapInArrow(
        extract_texts, pages["page_id", "url"].schema.add("text", "string")
    )


def extract_main_text_local(pages: list[Page], passage_tokens: int) -> list[str]:
    """Extract each page's main text in memory, treating all pages as one host and directory."""
    shard = Shard.of(pages, [""] * len(pages), passage_tokens)
    results = _classify_pages(shard, shard.places()[1], *shard.counts())
    _, pair_totals, pair_indices = _count_pairs(results)
    return _texts(shard, results, pair_indices, pair_totals)


def _build_shard_table(
    pages: DataFrame, passage_tokens: int, shard_pages: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Materialize a scratch table with one row per shard and return it with the total token count."""
    normalized_url = lower(coalesce("url", lit("")))
    host, path = (
        regexp_extract(normalized_url, _FOLDER_PATTERN, group) for group in (1, 2)
    )
    pages = pages.select(
        struct("page_id", "url").alias("name"),
        coalesce("html", lit("")).alias("html"),
        concat(host, path).alias("folder"),
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            _split_batch(batch, shard_pages, shard_bytes) for batch in batches
        )
        for shard_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            parsed_pages = [parse_page(html.as_py()) for html in chunk["html"]]
            shard = Shard.of(parsed_pages, chunk["folder"].to_pylist(), passage_tokens)
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "tokens": [sum(len(page.tokens) for page in parsed_pages)],
                    "pages": [pack(tuple(shard))],
                    "names": pa.ListArray.from_arrays([0, len(chunk)], chunk["name"]),
                }
            )

    schema = StructType.fromDDL("shard long, tokens long, pages binary")
    schema.add("names", ArrayType(pages.schema["name"].dataType))
    shards_df, metrics = materialize_with_metrics(
        pages.mapInArrow(build_shards, schema), tokens=F.sum("tokens")
    )
    return shards_df, metrics["tokens"] or 0


def _split_batch(
    batch: pa.RecordBatch, max_pages: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["html"]).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        for offset in range(start, end, max_pages):
            yield batch[offset : min(offset + max_pages, end)]


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    return Shard(*unpack(row["pages"].as_py()))


def _classify_pages(
    shard: Shard, key_indices: list[KeyIndices], keys: np.ndarray, totals: np.ndarray
) -> list[_PageResult]:
    results = []
    for page, page_key_indices in zip(shard.outlines(), key_indices):
        is_kept, provisional = (), None
        if page.blocks:
            is_kept, provisional = classify_blocks_by_host(
                page, page_key_indices, keys, totals, shard.passage_tokens
            )
        results.append(
            (_get_kept_spans(page, is_kept), provisional and tuple(provisional))
        )
    return results


def _count_pairs(
    results: list[_PageResult],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted (trait, passage) keys, their page counts and each page's key indices."""
    keys_by_page = [
        (
            ProvisionalExtraction(*provisional).pairs()[0]
            if provisional
            else np.empty(0, np.uint64)
        )
        for _, provisional in results
    ]
    keys, counts = np.unique(
        np.concatenate([*map(np.unique, keys_by_page)]), return_counts=True
    )
    return keys, counts, [keys.searchsorted(page_keys) for page_keys in keys_by_page]


def _texts(
    shard: Shard,
    results: list[_PageResult],
    pair_indices: list[np.ndarray],
    pair_totals: np.ndarray,
) -> list[str]:
    texts = []
    for page_idx, (page, (spans, provisional)) in enumerate(
        zip(shard.outlines(), results)
    ):
        if provisional:
            spans = _get_kept_spans(
                page,
                ProvisionalExtraction(*provisional).settle(
                    page, pair_totals[pair_indices[page_idx]]
                ),
            )
        tokens = shard.tokens(page_idx)
        texts.append(
            " ".join(chain.from_iterable(tokens[start:end] for start, end in spans))
        )
    return texts


def _get_kept_spans(page: Page, is_kept: Iterable[bool]) -> list[tuple[int, int]]:
    return [block[:2] for block in compress(page.blocks, is_kept)]
