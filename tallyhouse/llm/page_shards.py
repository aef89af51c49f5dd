"""Bounded-size shards of parsed pages, with passage hash keys that are consistent across shards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import fields
from itertools import accumulate, starmap
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.hashing import hash_ngrams, mix64
from tallyhouse.llm.html_pages import Block, Element, Page
from tallyhouse.llm.shard_counts import pack, unpack
from tallyhouse.llm.suffix_array import find_distinct_passages


class KeyIndices(NamedTuple):
    """Indices of a page's keys in its shard's sorted key array.

    There is one index per passage (in order), per folder level (starting at the host), and per
    block path.
    """

    passages: np.ndarray
    folders: np.ndarray
    paths: np.ndarray


class Shard(NamedTuple):
    """A batch of pages from any hosts. A passage key is a 64-bit hash of its host and tokens."""

    passage_tokens: int
    hosts: np.ndarray
    texts: list[bytes]
    sizes: np.ndarray
    structure: bytes
    traits: np.ndarray
    trait_sizes: np.ndarray

    @classmethod
    def of(
        cls, pages: Sequence[Page], folders: Sequence[str], passage_tokens: int
    ) -> Shard:
        """Build a shard from pages and their URL folders, such as ``example.org/en/news``."""
        # Tokens are never empty and contain no newlines, so an empty token can terminate each page.
        texts = ["\n".join([*page.tokens, ""]).encode() for page in pages]
        sizes = np.array([len(page.tokens) + 1 for page in pages])
        to_tuple = attrgetter(*(field.name for field in fields(Element)))
        structure = [
            ([*map(tuple, page.blocks)], [*map(to_tuple, page.marked)])
            for page in pages
        ]
        hosts, traits, trait_sizes = [], [], []
        for page, folder in zip(pages, folders):
            _, *folder_keys = accumulate(folder.split("/"), _hash_child_key, initial=0)
            hosts.append(folder_keys[0])
            traits += folder_keys + [
                (block.path + hosts[-1]) % 2**64 for block in page.blocks
            ]
            trait_sizes.append((len(folder_keys), len(page.blocks)))
        page_data = np.array(hosts, np.uint64), texts, sizes, pack(structure)
        trait_keys = mix64(np.array(traits, np.uint64))
        return cls(passage_tokens, *page_data, trait_keys, np.array(trait_sizes))

    def outlines(self) -> Iterator[Page]:
        """Yield each page's structure without its tokens."""
        for blocks, marked in unpack(self.structure):
            yield Page([], [*starmap(Block, blocks)], [*starmap(Element, marked)])

    def tokens(self, page_index: int) -> list[str]:
        """Return the tokens of one page."""
        return self.texts[page_index].decode().split("\n")[:-1]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct passage, folder and path keys, and the page count of each."""
        token_ids, keys, in_bounds = self._encoded()
        starts, counts, _ = find_distinct_passages(
            self._by_page(token_ids), self.passage_tokens
        )
        starts, counts = starts[in_bounds[starts]], counts[in_bounds[starts]]
        traits_by_page = _split_by_sizes(self.traits, self.trait_sizes.sum(axis=1))
        traits = np.array(
            [
                key
                for page_traits in traits_by_page
                for key in set(page_traits.tolist())
            ],
            np.uint64,
        )
        unique_keys, indices = np.unique(
            np.append(keys[starts], traits), return_inverse=True
        )
        counts = np.bincount(indices, np.append(counts, np.ones(len(traits))))
        return unique_keys, counts.astype(np.int64)

    def places(self) -> tuple[np.ndarray, list[KeyIndices]]:
        """Return the same keys as `counts`, and each page's indices into them."""
        _, keys, in_bounds = self._encoded()
        unique_keys, indices = np.unique(
            np.append(self.traits, keys[in_bounds]), return_inverse=True
        )
        traits = _split_by_sizes(indices[: len(self.traits)], self.trait_sizes.ravel())
        passages = _split_by_sizes(
            indices[len(self.traits) :], (self.sizes - self.passage_tokens).clip(0)
        )
        return unique_keys, [*map(KeyIndices, passages, traits[::2], traits[1::2])]

    def _encoded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dictionary-encode the tokens and hash the passage starting at each one.

        Returns the token ids, the passage keys, and a mask of passages that fit within their page.
        """
        tokens = pc.split_pattern(
            pa.array(self.texts, pa.large_binary()), "\n"
        ).flatten()
        tokens = tokens.dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        vocabulary = tokens.dictionary.to_numpy(False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[token_ids]
        passage_hashes = hash_ngrams(
            np.pad(hashes, (0, self.passage_tokens - 1)), self.passage_tokens
        )
        keys = mix64(passage_hashes + np.repeat(self.hosts, self.sizes))
        remaining = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(
            len(token_ids)
        )
        # Give each host a disjoint range of token ids so that passages never match across hosts.
        offsets = np.unique(self.hosts, return_inverse=True)[1] * len(vocabulary)
        return (
            token_ids + np.repeat(offsets, self.sizes),
            keys,
            remaining > self.passage_tokens,
        )

    def _by_page(self, values: np.ndarray) -> list[np.ndarray]:
        return [chunk[:-1] for chunk in _split_by_sizes(values, self.sizes)]


def _split_by_sizes(values: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split an array into consecutive chunks of the given sizes."""
    return [values[end - size : end] for end, size in zip(accumulate(sizes), sizes)]


def _hash_child_key(parent_key: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_key)
