"""Model arithmetic on array columns: softmax, argmax, pooling, focal loss.

All are higher-order array expressions evaluated on executors; no Python
worker and no collection of scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row.

    A column that a lambda refers to is otherwise computed again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def log_sum_exp(logits: Column) -> Column:
    """ln(sum(exp(x - max))) + max, computed stably."""
    return once(F.array_max(logits), lambda m: F.log(F.aggregate(
        logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))) + m)


def softmax(logits: Column) -> Column:
    """exp(x_i - max) / sum_j exp(x_j - max), in the logits' order."""
    exps = once(F.array_max(logits), lambda m: F.transform(logits, lambda x: F.exp(x - m)))
    return once(exps, lambda parts: once(
        F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x), lambda total: F.transform(parts, lambda x: x / total)))


def argmax(logits: Column) -> Column:
    """0-based position of the largest value; the lowest position wins ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def log_prob_at(logits: Column, index: Column) -> Column:
    """Log softmax probability at a 0-based index."""
    return F.get(logits, index) - log_sum_exp(logits)


def focal_loss(log_p: Column, alpha: float = 0.2, gamma: float = 2.0) -> Column:
    """alpha * (1 - p)^gamma * -ln p for the true class probability p."""
    p = F.exp(log_p)
    return F.lit(alpha) * F.pow(F.lit(1.0) - p, F.lit(gamma)) * (-log_p)


def masked_mean(vectors: Column, mask: Column, floor: float = 1e-9) -> Column:
    """Attention-mask-weighted mean of per-token vectors.

    out[j] = sum_i v[i][j] * mask[i] / max(sum_i mask[i], floor).  Padding
    positions (mask 0) contribute nothing; an all-zero mask gives zeros.
    """
    dim = F.size(F.get(vectors, 0))
    weighted = F.zip_with(vectors, mask, lambda v, m: F.transform(
        v, lambda x: x.cast("double") * F.coalesce(m, F.lit(0)).cast("double")))
    zeros = F.array_repeat(F.lit(0.0), dim)
    sums = F.aggregate(F.filter(weighted, lambda v: v.isNotNull()), zeros,
                       lambda acc, v: F.zip_with(acc, v, lambda a, b: a + F.coalesce(b, F.lit(0.0))))
    weight = F.aggregate(mask, F.lit(0.0), lambda acc, m: acc + F.coalesce(m, F.lit(0)).cast("double"))
    return once(F.greatest(weight, F.lit(floor)), lambda denom: F.transform(sums, lambda s: (s / denom).cast("float")))
