"""Repeated substrings from merged Burrows-Wheeler transforms.

Each shard of strings gets a transform of its own. The merged order of all
suffixes is then an interleave of the shards' orders: which shard comes next,
place by place. It is refined one character a round. Every shard's characters
are read in the present order and the places dealt stably by character; after
h rounds the suffixes are in order by their first h characters, and no suffix
was compared or sorted again. Neighbours with a common prefix of the wanted
length then form the intervals of repeated strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ends each string of a shard; no UTF-8 text holds this byte.
END = 0xFF
#: A shard's own order is by so many first characters, at least as many as are merged.
_SORTED = 64


@dataclass
class Shard:
    """Strings, each with ``END`` behind it, their suffixes in order and the character before each of these."""

    text: np.ndarray
    order: np.ndarray
    before: np.ndarray


def _eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number that orders like them; the text goes round."""
    turned = np.ascontiguousarray(np.resize(text, len(text) + 8))
    return np.ndarray(len(text), ">u8", turned, strides=(1,)).astype(np.uint64)


def transform(text: np.ndarray) -> Shard:
    """Sort a shard's suffixes by doubling the length of what they are compared by."""
    key, length = _eight(text), 8
    while True:
        order = np.argsort(key)
        key = key[order]
        if length >= _SORTED:
            return Shard(text, order, text[order - 1])
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1])).astype(np.uint64)
        key = rank << np.uint64(32) | np.roll(rank, -length)
        length *= 2


def interleave(shards: list[Shard], length: int) -> np.ndarray:
    """The shard of each suffix in the merged order by the first ``length`` characters (64 at most); up to 256 shards."""
    before = np.concatenate([shard.before for shard in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(shard.text) for shard in shards])
    read = np.empty_like(before)
    for _ in range(length):
        read[np.argsort(source, kind="stable")] = before
        source = source[np.argsort(read, kind="stable")]
    return source


def repeated(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes whose first ``length`` characters occur elsewhere: places in the joined shards, and their intervals' numbers.

    Places come in merged order, so equal numbers stand together.
    """
    offsets = np.cumsum([0] + [len(shard.text) for shard in shards[:-1]])
    places = np.concatenate([shard.order + offset for shard, offset in zip(shards, offsets)])
    merged = np.empty_like(places)
    merged[np.argsort(interleave(shards, length), kind="stable")] = places
    eight = np.concatenate([_eight(shard.text) for shard in shards])
    bounds = np.repeat(offsets + [len(shard.text) for shard in shards], [len(shard.text) for shard in shards])
    same = np.ones(len(merged) - 1, bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        # Strings that would reach past their shard hold its last END and are never asked for.
        part = eight[np.minimum(merged + at, bounds[merged] - 1)]
        same &= part[1:] == part[:-1]
    interval = np.cumsum(np.append(True, ~same))
    shared = np.append(False, same) | np.append(same, False)
    return merged[shared], interval[shared]
