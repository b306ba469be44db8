"""Sorted runs of byte strings that track longest common prefixes (LCPs) to avoid sending or comparing them twice.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, object]

# Sentinel for an exhausted run. Its LCP is lower than any real entry's, so it loses every comparison.
_EXHAUSTED = (-1, b"", None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix. The first ``known`` bytes are assumed equal and skipped."""
    end = min(len(one), len(other))
    one, other = one[known:end], other[known:end]
    if one == other:
        return end
    return end - ((int.from_bytes(one) ^ int.from_bytes(other)).bit_length() + 7) // 8


def front_encode(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Front-code sorted strings, returning each one's LCP length with its predecessor and its remaining suffix."""
    lcps = [
        common_prefix(previous, string)
        for previous, string in zip([b"", *strings], strings)
    ]
    return lcps, [string[lcp:] for lcp, string in zip(lcps, strings)]


def front_decode(
    shared: Iterable[int], tails: Iterable[bytes], payloads: Iterable
) -> Iterator[Entry]:
    string = b""
    for lcp, suffix, payload in zip(shared, tails, payloads):
        string = string[:lcp] + suffix
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge one or more sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and its LCP with the winner. Along the path of the last emitted string, both
    candidates therefore have a known LCP with that string, and the one with the longer LCP sorts first. Bytes are
    compared only on a tie, starting after the common prefix.
    """
    num_runs = len(runs)
    heads = [_EXHAUSTED] * num_runs
    losers: list[int | None] = [None] * num_runs
    lcps = [0] * num_runs

    def advance(run: int) -> None:
        heads[run] = next(runs[run], _EXHAUSTED)
        lcp, node = heads[run][0], (num_runs + run) // 2
        while node and (other_run := losers[node]) is not None:
            if lcps[node] > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, other_run, lcps[node]
            elif lcps[node] == lcp >= 0:
                current = heads[run][1]
                other = heads[other_run][1]
                lcps[node] = pos = common_prefix(current, other, lcp)
                if other[pos : pos + 1] < current[pos : pos + 1]:
                    losers[node], run = run, other_run
            node //= 2
        # During tree construction, a run is stored at the first empty node it reaches. Node 0 holds the overall winner.
        losers[node], lcps[node] = run, lcp

    for run in range(num_runs):
        advance(run)
    while lcps[0] >= 0:
        _, string, payload = heads[losers[0]]
        yield lcps[0], string, payload
        advance(losers[0])
