"""Mix sources to target weights by ordering each source by hash and sampling until its budget is reached.

Only keys and sizes are sorted and summed. This yields one cutoff per source, which each document compares with its
own key, so the text is never shuffled. Sources are stored as DataFrame rows, so their number is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, summarize
from kerbline.llm.frames import temp_column_name, with_struct_fields, with_lookup
from kerbline.llm.prefix_sums import with_exclusive_prefix_sums
from kerbline.runtime import materialize_as_parquet

# Words are separated by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    return F.regexp_count("text", F.lit(WORD))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources sorted by name, nulls last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    ranked_sources = with_exclusive_prefix_sums(
        sources, ["unnamed", "source"], place="1"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and ``taken`` (the amount sampled from the document).

    ``weights`` has columns ``source`` and ``weight``. ``size`` defaults to the word count but can be another count,
    such as tokens. ``total`` (by default the size of all documents) is allocated to sources by weight. Each source is
    capped at ``max_epochs`` times its size, and the excess is redistributed to the others. A source's budget is its
    rounded target. It is filled with as many full epochs as fit, then with documents in seeded hash order, truncating
    the last one to meet the budget exactly.

    A null text or size counts as 0. Null is a valid source, and sources without a positive weight are not sampled.
    Duplicate rows are counted separately. If the cutoff falls on them, the remaining budget is split evenly, rounded
    down. Text length is not limited. Existing output columns are overwritten, and empty input gives empty output. The
    result does not depend on row order or partitioning.
    """
    allocation_col = temp_column_name()
    planned = _with_allocation(
        docs,
        allocation_col,
        weights,
        word_count() if size is None else size,
        total,
        max_epochs,
        seed,
    )
    return with_struct_fields(planned, F.col(allocation_col)).drop(allocation_col)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` by word count, returning one row per document and ``epoch`` (1-based) with its ``size``.

    The document at each source's cutoff is truncated after its last sampled word. Documents without words contribute
    nothing and are dropped.
    """
    allocation_col = temp_column_name()
    size = f"{allocation_col}.size"
    taken = f"{allocation_col}.taken"
    planned = _with_allocation(
        docs, allocation_col, weights, word_count(), total, max_epochs, seed
    )
    epoch_rows = with_columns(
        planned,
        epoch=f"explode(if({taken} > 0, sequence(1, int(ceil({taken} / {size}))), NULL))",
    )
    n_words = f"least({size}, {taken} - (epoch - 1) * {size})"
    segments = f"zip_with(split(text, r'{WORD}'), regexp_extract_all(text, r'{WORD}', 0), (gap, word) -> gap || word)"
    truncated = f"array_join(slice({segments}, 1, int({n_words})), '')"
    return with_columns(
        epoch_rows, text=f"if({n_words} < {size}, {truncated}, text)", size=n_words
    ).drop(allocation_col)


def _with_allocation(
    docs: DataFrame,
    output_col: str,
    weights: DataFrame,
    size: Column,
    total: float | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Add the :func:`plan_mix` columns as a struct in ``output_col``, which temporarily holds the document size."""
    docs = docs.withColumn(output_col, F.greatest(size.cast("bigint"), F.lit(0)))
    key = f"xxhash64({seed}L, doc_id, text)"
    key_sizes = materialize_as_parquet(
        summarize(
            docs,
            ["source", F.expr(key).alias("key")],
            size=f"sum({output_col})",
            copies="count(*)",
        )
    )
    sources = _with_budgets(
        summarize(key_sizes, ["source"], source_size="sum(size)"),
        weights,
        total,
        max_epochs,
    )

    def build_allocation_expr(cutoff: str) -> str:
        partial_size = f"CASE WHEN {key} < {cutoff}.key THEN {output_col} WHEN {key} = {cutoff}.key THEN least({output_col}, {cutoff}.part) END"
        taken = f"{cutoff}.epochs * {output_col} + coalesce({partial_size}, 0)"
        return f"struct(struct({output_col} AS size, {cutoff}.source_size, {cutoff}.target, {taken} AS taken) AS {output_col})"

    return with_lookup(
        docs,
        _find_epoch_cutoffs(key_sizes, sources),
        build_allocation_expr,
        source=F.col("source"),
    )


def _with_budgets(
    sources: DataFrame, weights: DataFrame, total: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, its number of full ``epochs``, and the remainder (``rest``) for a partial epoch."""
    weights = materialize_as_parquet(
        summarize(weights, ["source"], weight="double(max(weight))")
    )
    weighted = with_lookup(
        sources,
        weights,
        "struct(greatest({}.weight, 0) AS weight)".format,
        source=F.col("source"),
    )
    sources = materialize_as_parquet(
        with_columns(weighted, most=f"{max_epochs} * source_size")
    )
    sources = with_columns(
        sources,
        target=f"least(most, weight * {_compute_water_fill_level(sources, total)!r}D)",
    )
    budget = "bigint(round(target))"
    divisor = "greatest(source_size, 1)"
    return with_columns(
        sources, epochs=f"{budget} DIV {divisor}", rest=f"{budget} % {divisor}"
    )


def _compute_water_fill_level(sources: DataFrame, total: float | None) -> float:
    """Compute the target per unit of weight, redistributing the excess of capped sources until convergence."""
    level = 0.0
    while True:
        is_capped = f"weight * {level!r}D > most"
        corpus_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, most, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        next_level = (
            ((corpus_size if total is None else total) - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_epoch_cutoffs(key_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the ``key`` that ends each source's last epoch and the amount (``part``) sampled per document with it."""
    cumulative_sizes = with_exclusive_prefix_sums(
        key_sizes, ["key"], ["source"], before="size"
    )
    build_remaining_expr = "struct({}.rest - before AS unspent)".format
    cutoffs = with_lookup(
        cumulative_sizes, sources, build_remaining_expr, source=F.col("source")
    ).where("unspent >= 0 AND unspent < size")
    cutoffs = cutoffs.selectExpr(
        "source AS cut_source", "key", "unspent DIV copies AS part"
    )
    cutoffs = sources.join(cutoffs, F.expr("source <=> cut_source"), "left")
    return materialize_as_parquet(
        cutoffs.select("source", "source_size", "target", "epochs", "key", "part")
    )
