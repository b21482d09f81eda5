"""Fill-in-the-middle examples: move a text's middle behind its end, so that a left-to-right model learns to infill.

Every Arrow batch is cut into units (words with the white space before them)
by ``pyarrow.compute``. The units of all texts lie in one flat array; each has
the row it came from and its place there, which tells its role: prefix, middle
or suffix. The units of a role are filtered out, regrouped by row and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import slices
from ratewise.session import python_workers_see_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: A byte that no UTF-8 text holds. It ends every unit before the text is split there.
END = b"\xff"


def units(texts: pa.Array) -> pa.ListArray:
    """Each text's units and an empty one after them."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()).fill_null(b""), pattern=UNIT, replacement=b"\\0" + END)
    return pc.split_pattern(marked, pattern=END)


def join_role(flat: pa.Array, has_role: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each row's units of one role as a single piece of text; ``counts`` says how many a row has."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), flat.filter(pa.array(has_role))), b"")


def rearrange(texts: pa.Array, draws: list[np.ndarray], rate: int, spm_rate: int) -> dict[str, pa.Array]:
    """The columns that :func:`fill_in_middle` adds, from four random numbers for every text."""
    lists = units(texts)
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    n = pc.list_value_length(lists).to_numpy().astype(np.int64) - 1
    first = np.concatenate(([0], np.cumsum(n + 1)))[:-1]
    place = np.arange(len(row)) - first[row]
    one, two = draws[0] % (n + 1), draws[1] % (n + 1)
    begin, end = np.minimum(one, two), np.maximum(one, two)
    prefix = join_role(flat, place < begin[row], begin)
    middle = join_role(flat, (place >= begin[row]) & (place < end[row]), end - begin)
    suffix = join_role(flat, place >= end[row], n + 1 - end)

    whole = texts.cast(pa.binary()).fill_null(b"")
    plain = (n == 0) | (draws[2] % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(whole, pattern=mark).to_numpy(zero_copy_only=False)
    plain, spm = pa.array(plain), pa.array(draws[3] % 100 < spm_rate)
    output = pc.if_else(plain, whole, pc.if_else(
        spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b"")))
    size = {"prefix_chars": prefix, "middle_chars": middle}
    return {
        "n": pa.array(n),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        **{name: pc.if_else(plain, None, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64())) for name, piece in size.items()},
        "output": output.cast(pa.string()),
    }


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_rate: int = 80, seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``rate`` percent of the texts are cut at two random places among their
    ``n`` units and rearranged: ``spm`` puts the suffix first, ``psm`` the
    prefix, and both end with the middle. ``spm_rate`` percent of these take
    the form ``spm``. The rest stay ``plain``, as do empty texts and those
    that hold one of the marks. Null texts count as empty. The choices follow
    from ``seed`` and the id alone, so repeated rows give repeated results;
    a null id draws like an empty one. Other columns are ignored.
    """
    python_workers_see_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text")):
            columns = rearrange(batch.column("text"), [batch.column(f"draw{i}").to_numpy() for i in range(4)], rate, spm_rate)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **columns})

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_col)


def restore(output: Column, form: Column) -> Column:
    """The original text of a row of :func:`fill_in_middle`."""
    pieces = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
