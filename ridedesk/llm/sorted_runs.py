"""Longest common prefix (LCP) utilities and k-way merge for front-coded sorted runs."""

from collections.abc import Iterable, Iterator, Sequence

# An entry in a sorted run: (LCP length with the previous string, remaining suffix).
FrontCoded = tuple[int, bytes]

_EXHAUSTED = (-1, b"")


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def common_prefix_lengths(sorted_strings: Sequence[bytes]) -> list[int]:
    """Return the LCP array: each string's common prefix length with its predecessor."""
    return list(map(common_prefix, [b"", *sorted_strings], sorted_strings))


def merge_runs(runs: Sequence[Iterable[FrontCoded]]) -> Iterator[tuple[int, int]]:
    """Merge runs with a loser tree, yielding each string's run index and LCP with its predecessor.

    Each node stores the LCP of its loser and winner. Along the path of the last emitted string,
    these LCPs are all relative to that string, as is the LCP of the next string in its run. The
    longer LCP therefore wins without a byte comparison, and ties are compared from the LCP onward.
    """
    readers = [iter(run) for run in runs]
    num_leaves = len(readers)
    first_entries = [next(reader, _EXHAUSTED) for reader in readers]
    heads = [string for _, string in first_entries]
    losers: list[tuple[int, int] | None] = [None] * num_leaves

    def sift_up(winner: int, lcp: int) -> tuple[int, int] | None:
        node = (num_leaves + winner) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner, lcp
                return None
            opponent, opponent_lcp = losers[node]
            if opponent_lcp > lcp:
                losers[node], winner, lcp = (winner, lcp), opponent, opponent_lcp
            elif opponent_lcp == lcp >= 0:
                winner_head = heads[winner]
                opponent_head = heads[opponent]
                pair_lcp = common_prefix(winner_head, opponent_head, lcp)
                if (
                    opponent_head[pair_lcp : pair_lcp + 1]
                    < winner_head[pair_lcp : pair_lcp + 1]
                ):
                    winner, opponent = opponent, winner
                losers[node] = opponent, pair_lcp
            node //= 2
        return winner, lcp

    # Build the tree. Each insertion stops at the first empty node, so only the last reaches the root.
    root = None
    for run, (lcp, _) in enumerate(first_entries):
        root = sift_up(run, lcp)
    while root and root[1] >= 0:
        yield root
        run = root[0]
        lcp, suffix = next(readers[run], _EXHAUSTED)
        heads[run] = heads[run][:lcp] + suffix
        root = sift_up(run, lcp)
