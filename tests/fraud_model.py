"""Sequential models of the fraud rule and account reports, used as brute-force checks."""

import heapq
import math
from collections import defaultdict


def _small(a, small):
    return a is not None and not math.isnan(a) and a < small


def _large(a, large):
    return a is not None and not math.isnan(a) and a > large


def by_account(rows):
    """rows: (account_id, ts_us, seq, amount) -> per account, deduplicated on seq and ordered."""
    seen = {}
    for r in rows:
        seen.setdefault(r[2], r)
    groups = defaultdict(list)
    for r in seen.values():
        groups[r[0]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[1], r[2]))
    return groups


def any_timer_alerts(rows, small=1.0, large=500.0, timeout_us=60_000_000):
    """Process rows one by one with a flag and a timer per row; any firing timer clears the flag."""
    alerts = set()
    for g in by_account(rows).values():
        flag = False
        timers = []
        for acc, ts, seq, amount in g:
            while timers and timers[0] <= ts:
                heapq.heappop(timers)
                flag = False
            if flag and _large(amount, large):
                alerts.add(seq)
            flag = False
            if _small(amount, small):
                flag = True
            heapq.heappush(timers, ts + timeout_us)
    return alerts


def own_timer_alerts(rows, small=1.0, large=500.0, timeout_us=60_000_000):
    alerts = set()
    for g in by_account(rows).values():
        for prev, cur in zip(g, g[1:]):
            if _small(prev[3], small) and _large(cur[3], large) and cur[1] < prev[1] + timeout_us:
                alerts.add(cur[2])
    return alerts


def flag_expiry(rows, timeout_us=60_000_000):
    """seq -> (expiry_us, prev_seq)."""
    out = {}
    for g in by_account(rows).values():
        for i, r in enumerate(g):
            window = [x[1] for x in g[: i + 1] if x[1] > r[1] - timeout_us]
            out[r[2]] = (min(window) + timeout_us, g[i - 1][2] if i else None)
    return out
