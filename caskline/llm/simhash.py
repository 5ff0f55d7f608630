"""SimHash fingerprints of lines, computed with built-in Spark functions only.

Each fingerprint bit is the majority vote of one hash bit across a line's distinct words. A fingerprint has four
36-bit blocks. By the pigeonhole principle, two fingerprints within Hamming distance 3 share at least one block.

If every word contributed to every bit, one typo in a ten-word line would flip a seventh of the bits and no block
would match. The projection is therefore sparse: the first block is computed from the whole line, and each of the
others from one third of it, so changing two words leaves a block intact. A third of a short line has too few
features, so each of those blocks uses the other two thirds instead, which tolerates one changed word. Lines with
fewer than three words, as in scripts without spaces, use character trigrams as features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.functions.columns import alias_columns

BLOCK_COLUMNS = ("block_0", "block_1", "block_2", "block_3")

_LANE_INDICES = range(3)
_SHORT_LINE_WORDS = 15
# Each sum counts three bit positions at once in the 20-bit lanes of a long, so a block takes twelve sums.
_SUM_INDICES = range(12)
_LANE_BITS = 20
_LANE_MASK = f"{1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS}L"


def compute_fingerprints(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``BLOCK_COLUMNS`` of each non-empty ``words`` array, returning one row per distinct ``keys``.

    Rows with equal keys must have equal words. Such duplicates scale all counts equally, so majorities are unchanged.
    """
    features_sql = "IF(size(words) >= 3, words, regexp_extract_all(concat_ws(' ', '', words, ' '), '(?=(...))'))"
    boundaries = [f"(size(features) * {i} DIV 3)" for i in range(4)]
    segments = [
        f"array_distinct(slice(features, int({start} + 1), int({stop} - {start})))"
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    feature_hashes = (
        lines.select(
            *keys,
            *alias_columns(
                is_short=f"size(words) < {_SHORT_LINE_WORDS}", features=features_sql
            ),
        )
        .selectExpr(
            *keys,
            "is_short",
            f"inline_outer(arrays_zip({', '.join(segments)})) AS (word_0, word_1, word_2)",
        )
        .withColumns(
            {
                f"hash_{n}": F.expr(f"IF(word_{n} IS NULL, 0L, xxhash64(word_{n}))")
                for n in _LANE_INDICES
            }
        )
    )
    bit_counts = feature_hashes.groupBy(*keys, "is_short").agg(
        *alias_columns(**{f"voters_{n}": f"count(word_{n})" for n in _LANE_INDICES}),
        *alias_columns(
            **{
                f"ones_{bit}_{n}": f"sum(shiftright(hash_{n}, {bit}) & {_LANE_MASK})"
                for n in _LANE_INDICES
                for bit in _SUM_INDICES
            }
        ),
    )
    # Unlike IF branches, array elements benefit from subexpression elimination and each get their own codegen method.
    blocks = [_majority_vote_sql(_LANE_INDICES)] + [
        f"array({_majority_vote_sql([n])}, {_majority_vote_sql([other for other in _LANE_INDICES if other != n])})[int(is_short)]"
        for n in _LANE_INDICES
    ]
    return bit_counts.select(*keys, *alias_columns(**dict(zip(BLOCK_COLUMNS, blocks))))


def bucket_keys() -> Column:
    """Return an array of LSH bucket keys: each block tagged with its index in the high bits unused by the lanes."""
    return F.array(
        *[
            F.col(block).bitwiseOR(index << 3 * _LANE_BITS)
            for index, block in enumerate(BLOCK_COLUMNS)
        ]
    )


def _majority_vote_sql(segments: Sequence[int]) -> str:
    """Build the SQL for one block. Each lane is biased so its top bit is set iff more than half the votes are ones."""

    def sum_segments(column_prefix: str) -> str:
        return " + ".join(f"{column_prefix}_{segment}" for segment in segments)

    bias = f"({2 ** (_LANE_BITS - 1) - 1} - ({sum_segments('voters')}) DIV 2) * {_LANE_MASK}"
    return " | ".join(
        f"shiftleft(shiftright({sum_segments(f'ones_{bit}')} + {bias}, {_LANE_BITS - 1}) & {_LANE_MASK}, {bit})"
        for bit in _SUM_INDICES
    )
