"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` packs the rank of the pair starting at symbol ``i`` into its high bits and ``i`` into its low bits.
Each internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest
rank. A merge updates three leaves, each in logarithmic time, and merging stops when no mergeable pair remains.
A word's symbols form a linked list between two boundary sentinels, which never merge.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallystick.llm.hashing import MISSING, HashTable, lengths_to_offsets

_BOUNDARY_ID = (1 << 31) - 1
_NO_PAIR = (1 << 63) - 1
_POSITION_MASK = (1 << 32) - 1

# With fewer words of the same tree width than this, vectorization costs more than it saves.
_MIN_WORDS_PER_BATCH = 24
_MAX_LEAVES_PER_BATCH = 1 << 17


def _batch_by_tree_width(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, word indices)`` batches of words with the same leaf count, sized to fit in the CPU cache."""
    widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
    for width in np.unique(widths).tolist():
        word_indices, batch_size = np.flatnonzero(widths == width), max(
            _MAX_LEAVES_PER_BATCH // width, 1
        )
        yield from (
            (width, word_indices[start : start + batch_size])
            for start in range(0, len(word_indices), batch_size)
        )


class MergeRules:
    """A tokenizer's merge rules, given as ``(left id, right id, merged id)`` tuples in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._rank_table = HashTable.of(
            np.array(list(self._ranks), np.uint64), np.array(list(self._ranks.values()))
        )
        self._merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to the words concatenated in ``symbols``, and return the new symbols and lengths."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        for width, word_indices in _batch_by_tree_width(lengths):
            columns = np.arange(-1, width - 1)
            in_word = (columns >= 0) & (columns < lengths[word_indices, None])
            positions = (offsets[word_indices, None] + columns)[in_word]
            words = np.full(in_word.shape, _BOUNDARY_ID)
            words[in_word] = symbols[positions]
            if len(words) >= _MIN_WORDS_PER_BATCH:
                self._merge_in_step(words)
            else:
                words = np.array([self._merge_word(word) for word in words.tolist()])
            symbols[positions] = words[in_word]
        keep_mask = symbols != _BOUNDARY_ID
        return symbols[keep_mask].astype(np.int32), np.diff(
            lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge_word(self, word: list[int]) -> list[int]:
        """Merge one sentinel-padded word. The right symbol of each merged pair is replaced with a sentinel."""
        width = len(word)
        next_pos = list(range(1, width + 1))
        prev_pos = list(range(-1, width - 1))

        def compute_leaf(pos: int) -> int:
            rank = self._ranks.get(word[pos] << 32 | word[next_pos[pos]])
            return _NO_PAIR if rank is None else rank << 32 | pos

        tree = [_NO_PAIR] * width + [*map(compute_leaf, range(width - 1)), _NO_PAIR]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            word[left], word[right] = int(self._merged[tree[1] >> 32]), _BOUNDARY_ID
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], right, left):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return word

    def _merge_in_step(self, words: np.ndarray) -> None:
        """Merge each row of ``words`` in place. Each vectorized iteration applies one merge per unfinished word."""
        num_words, width = words.shape
        symbols = words.reshape(-1)
        positions = np.arange(len(symbols))
        next_pos = np.minimum(positions + 1, positions[-1])
        prev_pos = positions - 1

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._rank_table.get(
                (symbols[pos] << 32 | symbols[next_pos[pos]]).view(np.uint64)
            )
            return np.where(
                ranks == MISSING, _NO_PAIR, ranks.astype(np.int64) << 32 | pos
            )

        trees = np.empty((num_words, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions).reshape(num_words, width)
        level_starts = [width >> height for height in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.reshape(-1)
        tree_offsets = np.arange(num_words) * 2 * width
        while len(tree_offsets := tree_offsets[nodes[tree_offsets + 1] != _NO_PAIR]):
            roots = nodes[tree_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[roots >> 32], _BOUNDARY_ID
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos, min_value in (
                (prev_pos[left], compute_leaves(prev_pos[left])),
                (right, _NO_PAIR),
                (left, compute_leaves(left)),
            ):
                node = width + (pos & (width - 1))
                for _ in level_starts:
                    nodes[tree_offsets + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, nodes[tree_offsets + (node ^ 1)]
                    )
                nodes[tree_offsets + 1] = min_value
