"""Best-fit packing of token sequences, improved by swapping documents.

Documents are encoded and end with an id of their own; those longer than a sequence
are cut. Spark deals the pieces at random to groups of bounded size, and each group
is packed in one task: best fit, longest first, then a local search. It moves documents
between underfull bins, or exchanges one for one and two for one, from the emptiest bin
on. Each step raises the sum of squared fills, so bins run empty. A group stops when it
has as few bins as its tokens need, or when no bin more is saved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches, text_encoder, tokenizer_path
from claimforge.session import run_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed by one task. Groups waste at most one partly filled sequence each.
GROUP_PIECES = 20_000
#: Bins among which a search exchanges documents.
SEARCH_BINS = 128

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
           most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of each whole text: columns of ``PIECES``, ``ids`` (32-bit) only on demand.

    A document longer than ``most`` is cut so that all pieces but the first are full.
    """
    path = tokenizer or tokenizer_path()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for part in parts:
            names, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
            for some in batches(texts):
                rows = []
                for name, ids in zip(names[some], encoder.encode(texts[some]), strict=True):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        raw = ids[a:b].tobytes()
                        rows.append((name, i, a, b - a, zlib.crc32(raw), raw if with_ids else None))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    [field.split()[0] for field in PIECES.split(", ")])

    return docs.select("doc_id", "text").transform(map_batches, run, PIECES)


def best_fit(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Bin of each length (longest first): the fullest bin with room, else a new one."""
    room: list[list[int]] = [[] for _ in range(most + 1)]  # bins by the room they have left
    rooms, out, bins = 0, [], 0                            # rooms: bit r is set if room[r] has bins
    for length in lengths.tolist():
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            one = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, one, bins = most, bins, bins + 1
        left -= length
        if left:
            room[left].append(one)
            rooms |= 1 << left
        out.append(one)
    return np.array(out, np.int64)


def _choices(held: list[int], lengths: np.ndarray) -> np.ndarray:
    """What a bin may give: nothing, one document or two, as (sum, document, document or -1).

    Documents of equal length are interchangeable, so one stands for all.
    """
    alike: dict[int, list[int]] = {}
    for i in held:
        alike.setdefault(int(lengths[i]), []).append(i)
    groups, out = list(alike.items()), [(0, -1, -1)]
    for k, (length, own) in enumerate(groups):
        out.append((length, own[0], -1))
        if len(own) > 1:
            out.append((2 * length, own[0], own[1]))
        out += [(length + other, own[0], theirs[0]) for other, theirs in groups[k + 1:]]
    return np.array(out, np.int64)


def _exchange(held: list[list[int]], lengths: np.ndarray, most: int) -> list[list[int]]:
    """Empty some of these bins: take the best step of the emptiest bin that has one, until none has.

    A step moves a document out of the bin, or exchanges one or two of it for one or two
    shorter ones of another bin, but not two for two. The best one raises the sum of squared
    fills most.
    """
    held = [list(documents) for documents in held]
    fill = np.array([lengths[documents].sum() for documents in held], np.int64)
    choices = [_choices(documents, lengths) for documents in held]
    needed, going = -(-int(fill.sum()) // most), True
    while going and np.count_nonzero(fill) > needed:
        going = False
        offers = np.concatenate(choices)
        where = np.repeat(np.arange(len(held)), list(map(len, choices)))
        open_ = (fill[where] > 0) & (fill[where] < most)
        for one in np.argsort(fill, kind="stable").tolist():
            if not 0 < fill[one] < most:
                continue
            mine = choices[one][1:]
            gain = mine[:, [0]] - offers[:, 0]
            possible = (open_ & (where != one) & (gain > 0) & (gain <= most - fill[where])
                        & ((mine[:, [2]] < 0) | (offers[:, 2] < 0)))
            rise = np.where(possible, gain * (fill[where] - fill[one] + gain), 0)
            best = int(rise.argmax())
            if rise.flat[best] > 0:
                i, k = divmod(best, len(offers))
                other = int(where[k])
                out, into = set(mine[i, 1:].tolist()) - {-1}, set(offers[k, 1:].tolist()) - {-1}
                held[one] = [d for d in held[one] if d not in out] + sorted(into)
                held[other] = [d for d in held[other] if d not in into] + sorted(out)
                fill[one] -= gain[i, k]
                fill[other] += gain[i, k]
                for changed in (one, other):
                    choices[changed] = _choices(held[changed], lengths)
                going = True
                break
    return [documents for documents in held if documents]


def improve(lengths: np.ndarray, where: np.ndarray, most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Save bins by moves and exchanges, until no bin more can be saved or a round saves none.

    In each round, bins are dealt anew to searches of ``SEARCH_BINS``, since a step of a search
    looks at all of its bins.
    """
    held: list[list[int]] = [[] for _ in range(int(where.max(initial=-1)) + 1)]
    for i, one in enumerate(where.tolist()):
        held[one].append(i)
    needed, before, deal = -(-int(lengths.sum()) // most), len(held) + 1, np.random.default_rng(0)
    while needed < len(held) < before:
        before = len(held)
        order = deal.permutation(before).tolist()
        held = [documents for k in range(0, before, SEARCH_BINS)
                for documents in _exchange([held[i] for i in order[k:k + SEARCH_BINS]], lengths, most)]
    out = np.empty_like(where)
    for one, documents in enumerate(held):
        out[documents] = one
    return out


def pack_group(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of each length."""
    order = np.argsort(-lengths, kind="stable")
    ordered = lengths[order]
    where = improve(ordered, best_fit(ordered, most), most)
    by_bin = np.argsort(where, kind="stable")
    before = np.cumsum(ordered[by_bin]) - ordered[by_bin]
    new = np.concatenate([[True], where[by_bin][1:] != where[by_bin][:-1]])[:len(where)]
    offset = before - before[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    bins, offsets = np.empty_like(where), np.empty_like(where)
    bins[order] = where
    offsets[order[by_bin]] = offset
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
         most: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
         with_ids: bool = False) -> DataFrame:
    """A row for each piece: ``PIECES`` with its ``sequence_id`` and ``offset`` there.

    Null and empty texts are their end id alone. Repeated rows are packed once each. With
    ``with_ids``, a sequence is the ``ids`` of its pieces joined in order of ``offset``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    cut = pieces(docs, tokenizer, end_id, most, with_ids)
    cut.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    cut = spark.read.schema(f"{PIECES}, row long").parquet(folder)
    groups = -(-cut.count() // group_pieces)

    def run(group: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        bins, offsets = pack_group(rows["length"].to_numpy(), most)
        return rows.assign(sequence_id=(group[0] << 32) + bins, offset=offsets).drop(columns="group")

    narrow = "doc_id long, piece int, start long, length long, ids_crc32 long, row long"
    dealt = cut.drop("ids").withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(groups, 1))))
    packed = dealt.groupBy("group").applyInPandas(run, f"{narrow}, sequence_id long, offset long")
    if with_ids:
        packed = packed.join(cut.select("row", "ids"), "row")
    return packed.drop("row")
