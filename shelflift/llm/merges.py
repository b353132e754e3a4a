"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match produces candidate tokens for each word. They equal the exact BPE output if
every token is reachable by merging and no merge across a token boundary takes priority. All
boundaries are checked in one batch, and only words that fail fall back to iterative merging.

A batch of words is represented as two parallel arrays: flattened token ids and word indices.
"""

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Each merge requires a pass over the word, so longer words are merged in chunks of this size.
_PIECE_CHARACTERS = 64

Words = tuple[np.ndarray, np.ndarray]


class BpeModel:
    """A BPE vocabulary and the ranked merges that build it from single characters."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_suffix: str = ""
    ):
        self._characters = _character_ids(vocabulary, word_suffix)
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left_ids, right_ids, self._made = np.array(triples, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)

        # Merge rank and children of each token. Single characters have rank -1 and no children.
        ranks, merged = np.arange(len(merges)), self._made
        self._rank, self._left, self._right = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        self._rank[merged], self._left[merged], self._right[merged] = (
            ranks,
            left_ids,
            right_ids,
        )
        max_child_rank = np.maximum(self._rank[left_ids], self._rank[right_ids])
        if (self._rank[merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "each token needs one merge, ranked after those of its parts"
            )

        self._size = np.ones_like(self._rank)
        for left, right, token in triples:
            self._size[token] = self._size[left] + self._size[right]

        # A token is a valid candidate only if merging its own characters reproduces it.
        token_chars = {
            token: (token,) for token in set(self._characters.ravel().tolist()) - {-1}
        }
        for (left, right, token), valid in zip(
            triples, self._compatible(left_ids, right_ids, ranks)
        ):
            if valid and left in token_chars and right in token_chars:
                token_chars[token] = token_chars[left] + token_chars[right]
        self._branches, self._token_at = _build_trie(token_chars)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each word."""
        char_ids, char_word_idx = self.spell(words)
        tokens, word_idx = self.propose(char_ids, char_word_idx)
        failed = np.zeros(len(words), bool)
        failed[self.refuted(tokens, word_idx)] = True
        needs_merge = failed[char_word_idx]
        valid = ~failed[word_idx]
        merged, merged_word_idx = self.merge(
            char_ids[needs_merge], char_word_idx[needs_merge]
        )
        tokens = np.append(tokens[valid], merged)
        word_idx = np.append(word_idx[valid], merged_word_idx)
        return tokens[np.argsort(word_idx, kind="stable")], np.bincount(
            word_idx, minlength=len(words)
        )

    def spell(self, words: list[str]) -> Words:
        """Split words into character tokens, dropping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_idx = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, words), np.int64)
        )
        is_last = np.diff(word_idx, append=-1) != 0
        unknown_idx = self._characters.shape[1] - 1
        tokens = self._characters[
            is_last.view(np.int8), np.minimum(code_points, unknown_idx)
        ]
        return tokens[tokens >= 0], word_idx[tokens >= 0]

    def propose(self, char_ids: np.ndarray, word_idx: np.ndarray) -> Words:
        """Generate candidate tokens for each word by greedy left-to-right longest match."""
        ends = np.searchsorted(word_idx, word_idx, side="right")
        longest = char_ids.copy()
        next_start = np.arange(len(word_idx)) + 1
        start = np.arange(len(word_idx))
        node = np.full(len(word_idx), -1)
        depth = 0
        while len(start):
            node = self._branches.get_indexer(node << 32 | char_ids[start + depth])
            depth += 1
            token = self._token_at[node]
            matched = start[token >= 0]
            longest[matched], next_start[matched] = token[token >= 0], matched + depth
            active = (node >= 0) & (start + depth < ends[start])
            start, node = start[active], node[active]

        # Pointer doubling: each step skips twice as many tokens, or lands on the end sentinel.
        selected = _word_starts(word_idx)
        sentinel = len(word_idx)
        jump = np.append(np.where(next_start < ends, next_start, sentinel), sentinel)
        while (reached := jump[selected]).min(initial=sentinel) < sentinel:
            selected = np.append(selected, reached[reached < sentinel])
            jump = jump[jump]
        selected.sort()
        return longest[selected], word_idx[selected]

    def refuted(self, tokens: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return the indices of words with an adjacent token pair that BPE would not produce."""
        boundaries = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        valid = self._compatible(
            tokens[boundaries],
            tokens[boundaries + 1],
            np.full(len(boundaries), _NO_MERGE_RANK),
        )
        return word_idx[boundaries[~valid]]

    def merge(self, char_ids: np.ndarray, word_idx: np.ndarray) -> Words:
        """Compute the exact BPE tokens of each word, in time roughly linear in its length.

        Long words are split into chunks, whose boundaries are verified like those of candidate
        tokens. Tokens around an invalid boundary are re-merged, doubling the window each time,
        until all boundaries are valid.
        """
        char_pos = np.arange(len(word_idx)) - np.searchsorted(word_idx, word_idx)
        is_boundary = char_pos % _PIECE_CHARACTERS == 0
        needs_merge = np.ones(len(word_idx), bool)
        token_at, radius = char_ids.copy(), 2
        while len(indices := np.flatnonzero(needs_merge)):
            tokens, chunk_idx = self._merge_by_rank(
                char_ids[indices], is_boundary[indices].cumsum()
            )
            tokens = tokens[np.argsort(chunk_idx, kind="stable")]
            token_at[indices] = -1
            token_at[indices[self._size[tokens].cumsum() - self._size[tokens]]] = tokens

            starts = np.flatnonzero(token_at >= 0)
            tokens = token_at[starts]
            boundaries = np.flatnonzero(is_boundary[starts] & (char_pos[starts] > 0))
            valid = self._compatible(
                tokens[boundaries - 1],
                tokens[boundaries],
                np.full(len(boundaries), _NO_MERGE_RANK),
            )
            needs_merge = _near_boundary_mask(
                boundaries[~valid], radius, len(tokens)
            ).repeat(self._size[tokens])
            is_boundary = np.diff(needs_merge, prepend=False) | (char_pos == 0)
            radius = 2 * radius
        return token_at[token_at >= 0], word_idx[token_at >= 0]

    def _merge_by_rank(self, tokens: np.ndarray, word_idx: np.ndarray) -> Words:
        """Apply each word's highest-priority merge, from left to right, until none remain.

        Words are returned in completion order.
        """
        finished = [(tokens[:0], word_idx[:0])]
        tokens, ranks, stale = (
            tokens.copy(),
            np.empty_like(tokens),
            np.ones(len(word_idx), bool),
        )
        while len(word_idx):
            stale_pairs = np.flatnonzero(stale[:-1] & (word_idx[:-1] == word_idx[1:]))
            ranks[stale] = _NO_MERGE_RANK
            ranks[stale_pairs] = self._rank_of(
                tokens[stale_pairs], tokens[stale_pairs + 1]
            )
            starts = _word_starts(word_idx)
            min_rank = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_idx))
            )
            active = min_rank < _NO_MERGE_RANK
            finished.append((tokens[~active], word_idx[~active]))

            merge_pos = np.flatnonzero(active & (ranks == min_rank))
            # For overlapping occurrences of a pair, as in "aaaa", merge at every other position.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_pos, prepend=-2) > 1, merge_pos, 0)
            )
            merge_pos = merge_pos[(merge_pos - run_start) % 2 == 0]
            tokens[merge_pos], active[merge_pos + 1] = (
                self._made[ranks[merge_pos]],
                False,
            )
            stale = np.zeros(len(word_idx), bool)
            stale[merge_pos] = stale[merge_pos - 1] = True
            tokens = tokens[active]
            word_idx = word_idx[active]
            ranks = ranks[active]
            stale = stale[active]
        return tuple(map(np.concatenate, zip(*finished, strict=True)))

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked before ``limit`` crosses the boundary of each token pair.

        Each step undoes the most recent merge of either token. The subtokens that become adjacent
        at the boundary must not have a merge that takes priority over the undone one.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            has_conflict = self._rank_of(left, right) < limit
            compatible[pending[has_conflict]] = False

            # On a rank tie, the left merge is applied first.
            left_is_later = self._rank[left] > self._rank[right]
            max_rank = np.maximum(self._rank[left], self._rank[right])
            active = ~has_conflict & (max_rank >= 0)
            left = np.where(left_is_later, self._right[left], left)[active]
            right = np.where(left_is_later, right, self._left[right])[active]
            limit = (max_rank + ~left_is_later)[active]
            pending = pending[active]
        return compatible

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


def _word_starts(word_idx: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(word_idx, prepend=-1))


def _near_boundary_mask(
    boundaries: np.ndarray, radius: int, num_tokens: int
) -> np.ndarray:
    """Return a mask selecting the ``radius`` tokens on either side of each boundary."""
    start_counts = np.bincount(
        np.maximum(boundaries - radius, 0), minlength=num_tokens + 1
    )
    end_counts = np.bincount(
        np.minimum(boundaries + radius, num_tokens), minlength=num_tokens + 1
    )
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _character_ids(vocabulary: dict[str, int], word_suffix: str) -> np.ndarray:
    """Build a lookup table from code point to non-final and word-final token ids.

    The last column is reserved for unknown characters.
    """
    stripped_tokens = {token.removesuffix(word_suffix) for token in vocabulary}
    characters = [token for token in stripped_tokens if len(token) == 1]
    ids = np.full((2, ord(max(characters)) + 2), -1)
    for char in characters:
        ids[:, ord(char)] = [
            vocabulary.get(char + suffix, -1) for suffix in ("", word_suffix)
        ]
    return ids


def _build_trie(token_chars: dict[int, tuple[int, ...]]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie, returning an index of node keys and the token that ends at each node.

    Each key packs the node's parent (-1 for the root) and its character id into one integer.
    """
    nodes, token_by_node = {}, {}
    for token, char_ids in token_chars.items():
        node = -1
        for char_id in char_ids:
            node = nodes.setdefault(node << 32 | char_id, len(nodes))
        token_by_node[node] = token
    token_at = np.full(len(nodes) + 1, -1)
    token_at[list(token_by_node)] = list(token_by_node.values())
    return pd.Index(np.fromiter(nodes, np.int64)), token_at
