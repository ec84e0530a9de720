"""Plain Python versions of the cut search and information measures, for comparison."""

import math
from collections import Counter


def entropy_bits(labels):
    n = len(labels)
    return -sum(k / n * math.log2(k / n) for k in Counter(labels).values()) if n else 0.0


def bin_of(value, cuts):
    return 1 + sum(1 for c in cuts if c <= value)


def split_entropy(pairs, cuts):
    """pairs: (value, label); size-weighted label entropy in the bins of ``cuts``."""
    bins = {}
    for v, lab in pairs:
        bins.setdefault(bin_of(v, cuts), []).append(lab)
    n = len(pairs)
    return sum(len(ls) / n * entropy_bits(ls) for ls in bins.values())


def fitting(records):
    """records: (value, run_id, seq, label) -> the usable ones sorted by (value, run_id, seq)."""
    ok = [r for r in records if r[3] is not None and r[0] is not None and not math.isnan(r[0])]
    return sorted(ok, key=lambda t: (t[0], t[1], t[2]))


def sample_of(records, stride=10):
    return [(v, lab) for i, (v, _, _, lab) in enumerate(fitting(records)) if i % stride == 0]


def candidates(sample):
    distinct = sorted({v for v, _ in sample})
    return [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]


def greedy_cuts(records, n_bins_max=5, stride=10):
    sample = sample_of(records, stride)
    cands = candidates(sample)
    chosen = []
    for _ in range(n_bins_max - 1):
        left = [c for c in cands if c not in chosen]
        if not left:
            break
        chosen.append(min(left, key=lambda c: (round(split_entropy(sample, chosen + [c]), 12), c)))
    return chosen


def binned(value, cuts):
    """Bin of a value under sorted-or-not cuts; NULL and NaN go to the extra bin."""
    if value is None or math.isnan(value):
        return len(cuts) + 2
    return bin_of(value, cuts)


def mutual_info(pairs):
    """pairs: (bin, label) -> MI in nats."""
    n = len(pairs)
    pb, pc, pj = Counter(b for b, _ in pairs), Counter(c for _, c in pairs), Counter(pairs)
    return sum(k / n * math.log(k * n / (pb[b] * pc[c])) for (b, c), k in pj.items())
