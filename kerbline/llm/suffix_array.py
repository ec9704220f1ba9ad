"""Suffix sorting with DC3 (difference cover modulo 3; Karkkainen and Sanders, 2003) using DataFrame sorts and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.runtime import materialize_as_parquet

# Padding for positions past the end of a sequence. It sorts before every symbol and rank.
_END_SENTINEL = "-9223372036854775808L"
_SORT_KEYS = ["first", "second", "third"]


def rank_suffixes(sequences: DataFrame, depth: int) -> DataFrame:
    """Return ``seq``, zero-based ``start`` and ``rank`` for each suffix of materialized (``seq``, ``symbols``) rows.

    A suffix whose first ``depth`` symbols sort before those of another has a lower rank, so ordering by rank gives
    the suffix array to that depth. Suffixes never cross sequence boundaries. Each recursion level triples the depth
    and requires one spare bit in ``seq``.
    """
    triple_fields = ", ".join(
        f"{_get_or_sentinel('symbols', f'i + {offset}')} AS {name}"
        for offset, name in enumerate(_SORT_KEYS)
    )
    triples = sequences.selectExpr(
        "seq",
        f"inline(transform(symbols, (symbol, i) -> (i AS start, {triple_fields})))",
    )
    if depth <= 3:
        return materialize_as_parquet(
            _sorted(triples, _SORT_KEYS).select("seq", "start", "rank")
        )

    # Sample two thirds of the suffixes, rank their triples, and recurse on the two reduced sequences of ranks.
    sample_triples = triples.where("start % 3 > 0")
    triple_ranks = materialize_as_parquet(
        _sorted(sample_triples.select(*_SORT_KEYS).distinct(), _SORT_KEYS)
    )
    triple_ranks = sample_triples.join(triple_ranks, _SORT_KEYS).selectExpr(
        "2 * seq + start % 3 - 1 AS seq", "start", "rank"
    )
    reduced_sequences = materialize_as_parquet(
        summarize(triple_ranks, ["seq"], symbols=_collect_ordered("rank"))
    )
    sample_ranks = rank_suffixes(reduced_sequences, -(-depth // 3))
    sample_ranks = sample_ranks.selectExpr(
        "seq DIV 2 AS seq", "3 * start + seq % 2 + 1 AS start", "rank"
    )
    return _merge_suffix_ranks(
        materialize_as_parquet(
            sequences.join(
                summarize(sample_ranks, ["seq"], ranks=_collect_ordered("rank")),
                "seq",
                "left",
            )
        )
    )


def _get_or_sentinel(array: str, index: str) -> str:
    return f"coalesce(get({array}, int({index})), {_END_SENTINEL})"


def _collect_ordered(column: str) -> str:
    return f"sort_array(collect_list(struct(start, {column}))).{column}"


def _sorted(df: DataFrame, key: list[str]) -> DataFrame:
    """Sort by ``key`` and add an increasing ``rank``. The caller must materialize the result.

    The other columns break ties, which spreads a hot key across partitions. The rank's low 33 bits are the row number
    within a range partition, and its high bits are the partition id.
    """
    return df.orderBy(*dict.fromkeys([*key, *df.columns])).withColumn(
        "rank", F.monotonically_increasing_id()
    )


def _merge_suffix_ranks(sequences: DataFrame) -> DataFrame:
    """Rank all suffixes from the sample ``ranks`` by counting the smaller suffixes of each residue modulo 3.

    For any two residues, there is an offset of at most two symbols at which both suffixes are in the sample, so each
    pair of residues forms one list with a simple sort key. A suffix's positions in its two lists sum to the number of
    smaller suffixes, with those of its own residue counted twice. Subtracting its position in a list of only that
    residue corrects the double count.
    """

    def symbol_at(offset: int) -> str:
        return _get_or_sentinel("symbols", f"i + {offset}")

    def rank_at(offset: int) -> str:
        return _get_or_sentinel("ranks", f"i + {offset} - (i + {offset}) DIV 3 - 1")

    # List r contains residues r and r + 1; list r + 3 contains only residue r.
    keys = [
        (symbol_at(0), rank_at(1), "0L"),
        (rank_at(0), "0L", "0L"),
        (symbol_at(0), symbol_at(1), rank_at(2)),
    ]
    entries = [
        f"({list_id} AS list, {', '.join(f'{value} AS {name}' for value, name in zip(key, _SORT_KEYS))}, i AS start)"
        for list_id, key in enumerate(keys * 2)
    ]
    when_clauses = " ".join(
        f"WHEN {r} THEN array({entries[r]}, {entries[(r - 1) % 3]}, {entries[r + 3]})"
        for r in range(3)
    )
    entries_df = sequences.selectExpr(
        "seq",
        f"inline(flatten(transform(symbols, (symbol, i) -> CASE i % 3 {when_clauses} END)))",
    )
    entries_df = with_columns(
        materialize_as_parquet(
            _sorted(entries_df, ["list", *_SORT_KEYS]).drop(*_SORT_KEYS)
        ),
        part="shiftright(rank, 33)",
    )
    # Small enough to broadcast: at most one row per range partition and list.
    partition_offsets = summarize(
        entries_df, ["list", "part"], least="min(rank)", size="count(*)"
    )
    partition_offsets = with_columns(
        partition_offsets,
        shift="sum(size) OVER (PARTITION BY list ORDER BY part) - size - least",
    )
    joined_df = entries_df.join(
        F.broadcast(partition_offsets), ["list", "part"]
    ).repartition("seq")
    return summarize(
        joined_df, ["seq", "start"], rank="sum(if(list < 3, 1, -1) * (rank + shift))"
    )
