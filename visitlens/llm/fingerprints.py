"""Fingerprints of document versions: invertible Bloom lookup sketches of their paragraphs.

A text is the set of its paragraph digests, and a sketch adds every digest to one cell in each of three
rows of cells.  Subtracting the sketches of two versions cancels what they share.  Peeling then recovers
the rest: a cell with a single digest gives it away, and taking it out of its other cells frees more.
Where that gets stuck, the versions are sketched again in four times as many cells.  Everything here is a
column expression over one row, so comparing versions moves no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.columns import let

WORDS = 32  # longest run of words that counts as one paragraph
ROWS, CELLS = 3, 16  # cells of a sketch; a digest's place in a row takes four bits
PASSES = 12  # over the cells before peeling counts as stuck
RETRIES = 15  # each with four times the cells
FULL = 36  # digests of both versions that a sketch can tell apart if all of them differ
CHECK = 20  # last bits of a digest, which follow from the others and tell it from a sum of several


def _checked(first: Column) -> Column:
    """A digest from its first bits."""
    return F.shiftleft(first, CHECK).bitwiseOR(F.xxhash64(first).bitwiseAND(F.lit(2**CHECK - 1)))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; null, empty and blank texts have none.

    A paragraph is a line without the blanks around it.  One of more than ``WORDS`` words is cut after
    every so many, so that an edit inside it leaves what stands before the edit.
    """
    pattern = rf"[^\x20\x09-\x0D]++(?:[\x20\x09\x0B-\x0D]++[^\x20\x09-\x0D]++){{0,{WORDS - 1}}}"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    digests = F.transform(found, lambda p: _checked(F.shiftrightunsigned(F.xxhash64(p), CHECK)))
    return F.coalesce(F.array_distinct(digests), F.array().cast("array<bigint>"))


def _with(cells: Column, digests: Column) -> Column:
    """Put digests into their cells in every row, or take them out again: cells are exclusive-ors."""
    def row(r: int) -> Column:
        step = 1 << CHECK + 4 * r  # four bits of a digest name its cell
        places = F.sequence(F.lit(0).cast("bigint"), F.lit(step * (CELLS - 1)).cast("bigint"), F.lit(step).cast("bigint"))
        return F.zip_with(cells[f"r{r}"], places, lambda x, place: F.aggregate(
            F.filter(digests, lambda d: d.bitwiseAND(F.lit(step * (CELLS - 1))) == place), x, lambda x, d: x.bitwiseXOR(d))).alias(f"r{r}")
    return F.struct(*map(row, range(ROWS)))


def sketch(digests: Column) -> Column:
    """Rows of cells with the exclusive-or of the digests that fell into each.

    The sketch of two lists together is the difference of their sketches: what both have cancels.
    """
    empty = F.array_repeat(F.lit(0).cast("bigint"), CELLS)
    return _with(F.struct(*[empty.alias(f"r{r}") for r in range(ROWS)]), digests)


def _flat(cells: Column) -> Column:
    return F.flatten(F.array(*[cells[f"r{r}"] for r in range(ROWS)]))


def fingerprint(digests: Column) -> Column:
    """The sketch as text: a hexadecimal number for every cell, nothing for an empty one."""
    return F.array_join(F.transform(let(sketch(digests), _flat), lambda x: F.when(x == 0, "").otherwise(F.hex(x))), ",")


def peel(cells: Column) -> Column:
    """``found``, the digests in a sketch, and whether it got ``stuck`` before all were.

    A pass takes all digests that stand alone in some cell out of every row; the first one without any ends it.
    """
    alone = lambda x: (x != 0) & (_checked(F.shiftrightunsigned(x, CHECK)) == x)

    def once(state: Column) -> Column:
        return let(F.array_distinct(F.filter(_flat(state["cells"]), alone)), lambda some: F.struct(
            _with(state["cells"], some).alias("cells"),
            F.flatten(F.array(state["found"], some)).alias("found"), (F.size(some) > 0).alias("going")))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PASSES)), start, lambda s, _: F.when(s["going"], once(s)).otherwise(s), lambda s: F.struct(
        s["found"].alias("found"), F.exists(_flat(s["cells"]), lambda x: x != 0).alias("stuck")))


def changes(old: Column, new: Column) -> Column:
    """``removed`` and ``added``: the digests that only the old or only the new version has.

    A sketch that cannot be peeled, or could not be if all its digests differ, becomes four, each for
    the digests with the same next two bits, until all can.
    """
    def attempt(part: Column) -> Column:
        full = F.struct(F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("stuck"))
        return F.struct(part.alias("part"), F.when(F.size(part) > FULL, full).otherwise(peel(sketch(part))).alias("result"))

    def quarters(part: Column, turn: Column) -> Column:
        next_bits = lambda d: F.call_function("shiftrightunsigned", d, F.lit(62) - 2 * turn).bitwiseAND(F.lit(3))
        return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda q: F.filter(part, lambda d: next_bits(d) == q))

    def retry(state: Column, turn: Column) -> Column:
        return let(F.transform(state["open"], attempt), lambda tried: F.struct(
            F.flatten(F.transform(F.filter(tried, lambda t: t["result"]["stuck"]), lambda t: quarters(t["part"], turn))).alias("open"),
            F.flatten(F.array(state["found"], F.flatten(F.transform(
                F.filter(tried, lambda t: ~t["result"]["stuck"]), lambda t: t["result"]["found"])))).alias("found")))

    start = F.struct(F.array(F.concat(old, new)).alias("open"), F.array().cast("array<bigint>").alias("found"))
    found = F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES)), start,
                        lambda s, turn: F.when(F.size(s["open"]) == 0, s).otherwise(retry(s, turn)), lambda s: s["found"])
    # A sum that passed for a digest is in neither version.
    return let(found, lambda f: F.struct(F.array_intersect(old, f).alias("removed"), F.array_intersect(new, f).alias("added")))


def _common(old: Column, new: Column, changed: Column) -> Column:
    common = F.size(old) - F.size(changed["removed"])
    return F.coalesce(F.try_divide((2 * common).cast("double"), F.size(old) + F.size(new)), F.lit(1.0))


def likeness(old: Column, new: Column) -> Column:
    """From 0 to 1, the share of paragraphs that two versions have in common, given their digests; 1 for two empty ones."""
    return let(changes(old, new), lambda changed: _common(old, new, changed))


def compare_versions(docs: DataFrame, old_col: str = "old_text", new_col: str = "new_text") -> DataFrame:
    """Add ``removed``, ``added`` (digests of paragraphs) and ``likeness`` (0 to 1) of two texts in each row.

    A null text is an empty one; two empty texts are alike.  Repeated paragraphs of a text count once,
    repeated rows give repeated results, and columns of the three names are replaced.
    """
    both = F.struct(paragraph_digests(F.col(old_col)).alias("old"), paragraph_digests(F.col(new_col)).alias("new"))
    result = let(both, lambda b: let(changes(b["old"], b["new"]), lambda c: F.struct(
        c["removed"].alias("removed"), c["added"].alias("added"), _common(b["old"], b["new"], c).alias("likeness"))))
    names = ["removed", "added", "likeness"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return docs.select(*kept, F.inline(F.array(result)))
