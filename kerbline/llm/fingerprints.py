"""Fingerprints that tell which paragraphs differ between two versions of a text, in built-in functions alone.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011). The digest
of each paragraph goes into three cells, which keep a count, the XOR of their digests and the XOR of a checksum of
these. Subtracting two tables cancels what the texts share. A cell that is then left with one digest gives it away,
and taking that digest out of its other cells frees further ones.

A paragraph is a line that is not blank, without the spaces around it. Order and repeats of paragraphs do not count.
Tables are arrays of their cells that are not empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import let, with_struct_fields

NUM_HASHES = 3
# Cells per hash in a fingerprint: enough for about 25 differing paragraphs, however long the texts are.
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 8
MAX_ATTEMPTS = 12
PEELING_PASSES = 16

_EMPTY_CELLS = (
    "cast(array() AS array<struct<slot: bigint, n: int, digests: bigint, checks: int>>)"
)
_EMPTY_DIGESTS = "cast(array() AS array<struct<digest: bigint, n: int>>)"


def fingerprint(text: str = "text", width: int = DEFAULT_WIDTH) -> Column:
    """The fingerprint of a text column as a string: the width, and each used cell in hexadecimal.

    Equal texts have equal fingerprints. A null text has that of the empty one.
    """
    cell = "concat_ws(':', hex(cell.slot), hex(cell.n), hex(cell.digests), hex(cell.checks))"
    return F.expr(
        f"lower(concat_ws(',', '{width}', transform({_table(_paragraph_digests_sql(text), width)}, cell -> {cell})))"
    )


def paragraph_digests(text: str = "text") -> Column:
    """The distinct digests of a text's paragraphs, in order. ``xxhash64`` of a paragraph gives its digest."""
    return F.expr(_paragraph_digests_sql(text))


def compare_versions(
    pairs: DataFrame, old: str, new: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare the text columns ``old`` and ``new``, and add ``removed``, ``added``, ``likeness`` and ``attempts``.

    The first two are sorted paragraph digests. ``likeness`` is the share of all paragraphs that both texts have. The
    first attempt subtracts the tables of the two fingerprints. If too much differs for them, the texts are sketched
    again ``GROWTH`` times as wide, until all is recovered.

    A null text is empty, two texts without paragraphs have a likeness of 1, and no text is too long. Each row is
    compared by itself, so repeated rows and null ids stay as they are. Input columns named like the results are
    replaced, and an empty table gives an empty one.
    """
    peeled = _peel_cells(
        _subtract_cells(_table("old", "width"), _table("new", "width")), "width"
    )
    outcome = let(
        "peeled",
        peeled,
        "(size(peeled.cells) = 0 AS done, peeled.found AS found, attempt AS attempts)",
    )
    likeness = "coalesce(try_divide(size(old) - size(change.removed), size(old) + size(change.added)), 1D)"
    result = f"(change.removed AS removed, change.added AS added, {likeness} AS likeness, tried.attempts AS attempts)"
    retried = f"""aggregate(
        sequence(1, {MAX_ATTEMPTS}),
        struct(false AS done, {_EMPTY_DIGESTS} AS found, 0 AS attempts),
        (tried, attempt) ->
            if(tried.done, tried, {let("width", f"bigint({width} * power({WIDTH_GROWTH_FACTOR}, attempt - 1))", outcome)}),
        tried -> if(tried.done,
            {let("change", _build_diff("tried.found"), result)},
            raise_error('no table could be read')))"""
    both = f"zip_with(array({_paragraph_digests_sql(old)}), array({_paragraph_digests_sql(new)}), (old, new) -> {retried})[0]"
    return with_struct_fields(pairs, F.expr(both))


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Add ``removed`` and ``added`` from two columns of stored fingerprints, without the texts.

    Both are null if a fingerprint is null, the widths differ, or too much differs; :func:`compare_versions` can tell
    then. Each row is compared by itself, so repeated rows stay as they are. Input columns named like the results are
    replaced, and an empty table gives an empty one.
    """
    width = f"bigint(substring_index(`{old}`, ',', 1))"
    peeled = let(
        "width",
        width,
        _peel_cells(
            _subtract_cells(_parse_fingerprint(old), _parse_fingerprint(new)), "width"
        ),
    )
    change = let(
        "peeled",
        peeled,
        f"if(size(peeled.cells) = 0, {_build_diff('peeled.found')}, NULL)",
    )
    same_width = f"substring_index(`{old}`, ',', 1) = substring_index(`{new}`, ',', 1)"
    return with_struct_fields(pairs, F.expr(f"if({same_width}, {change}, NULL)"))


def _paragraph_digests_sql(text: str) -> str:
    paragraphs = rf"transform(split(coalesce(`{text}`, ''), '\n'), line -> trim(replace(line, '\r')))"
    return f"array_distinct(transform(array_remove({paragraphs}, ''), paragraph -> xxhash64(paragraph)))"


def _parse_fingerprint(column: str) -> str:
    numbers = "transform(split(cell, ':'), part -> bigint(conv(part, 16, -10)))"
    cell = let(
        "part",
        numbers,
        "(part[0] AS slot, int(part[1]) AS n, part[2] AS digests, int(part[3]) AS checks)",
    )
    return (
        f"transform(filter(split(`{column}`, ','), (cell, i) -> i > 0), cell -> {cell})"
    )


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(hash({digest}), 1)"


def _cell_entries(digest: str, count: str, width: int | str) -> str:
    """What one digest adds to each of its cells. Every hash has cells of its own, so these are distinct."""
    slots = [
        f"pmod(xxhash64({digest}, {number}), {width}) * {NUM_HASHES} + {number}"
        for number in range(NUM_HASHES)
    ]
    rest = f"{count} AS n, {digest} AS digests, {_checksum(digest)} AS checks"
    return (
        "array(" + ", ".join(f"struct({slot} AS slot, {rest})" for slot in slots) + ")"
    )


def _sum_entries(entries: str) -> str:
    """The cells that entries add up to. Sorting them keeps the work near linear for any width."""
    stops = "filter(sequence(1, size(sorted)), i -> i = size(sorted) OR sorted[i].slot <> sorted[i - 1].slot)"
    cell = """aggregate(
        slice(sorted, if(g = 0, 0, stops[g - 1]) + 1, stop - if(g = 0, 0, stops[g - 1]) - 1),
        sorted[stop - 1],
        (a, b) -> (a.slot AS slot, a.n + b.n AS n, a.digests ^ b.digests AS digests, a.checks ^ b.checks AS checks)
    )"""
    cells = f"filter(transform(stops, (stop, g) -> {cell}), c -> c.digests <> 0 OR c.n <> 0 OR c.checks <> 0)"
    return let(
        "sorted",
        f"sort_array({entries})",
        f"if(size(sorted) = 0, {_EMPTY_CELLS}, {let('stops', stops, cells)})",
    )


def _table(digests: str, width: int | str) -> str:
    return _sum_entries(
        f"flatten(transform({digests}, digest -> {_cell_entries('digest', '1', width)}))"
    )


def _subtract_cells(old: str, new: str) -> str:
    negated = "struct(cell.slot AS slot, -cell.n AS n, cell.digests AS digests, cell.checks AS checks)"
    return _sum_entries(f"concat({old}, transform({new}, cell -> {negated}))")


def _peel_cells(cells: str, width: str) -> str:
    """The digests ``found`` in a table with their signs, and the ``cells`` left. A pass takes all lone digests out."""
    lone = f"filter(state.cells, cell -> abs(cell.n) = 1 AND cell.checks = {_checksum('cell.digests')})"
    freed = f"""flatten(transform(array(1, -1), n -> transform(
        array_distinct(transform(filter(lone, cell -> cell.n = n), cell -> cell.digests)),
        digest -> struct(digest AS digest, n AS n))))"""
    taken_out = f"flatten(transform(freed, item -> {_cell_entries('item.digest', '-item.n', width)}))"
    after = f"""if(size(freed) = 0,
        struct(state.cells AS cells, state.found AS found, true AS stopped),
        struct({_sum_entries(f"concat(state.cells, {taken_out})")} AS cells, concat(state.found, freed) AS found,
            false AS stopped))"""
    return f"""aggregate(
        sequence(1, {PEELING_PASSES}),
        struct({cells} AS cells, {_EMPTY_DIGESTS} AS found, false AS stopped),
        (state, pass) -> if(state.stopped, state, {let("freed", let("lone", lone, freed), after)}))"""


def _build_diff(found: str) -> str:
    removed, added = (
        f"sort_array(transform(filter({found}, f -> f.n = {n}), f -> f.digest))"
        for n in (1, -1)
    )
    return f"struct({removed} AS removed, {added} AS added)"
