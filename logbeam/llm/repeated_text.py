"""Removing text that repeats across documents, by a depth-limited radix sort of suffixes.

A repeat is a window of ``depth`` bytes that also starts in a document with a
smaller id.  Every window belongs to an anchor, the 16 bytes in it with the
lowest hash, so equal windows have equal anchors, about one for 17 windows.  Anchors are
dealt to tasks by hash, each with the bytes of its windows.  There the suffixes
are sorted eight bytes at a time, the first ones first; after each pass only
groups with more than one document go on, and at full depth the equal groups
are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.llm.worker_memory import returns_memory
from logbeam.sources.workspace import stored_table

ANCHOR = 16
#: Bytes of text whose copies are settled at a time, and of those whose anchors are found at a time.
BUFFER_BYTES, ANCHORED_BYTES = 4_000_000, 1_000_000
#: Bytes of text whose windows are compared in one go, four such parts to a task, and windows that are sorted at a time.
PART_BYTES, SORTED_WINDOWS = 4_000_000, 250_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    return np.lib.stride_tricks.as_strided(data[:8].view(">u8"), (len(data) - 7,), (1,))


def anchors(data: np.ndarray, lengths: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts that follow each other in ``data``.

    Returns each run's text, first window, number of windows, and anchor's place and hash.
    """
    ends = np.cumsum(lengths)
    windows = np.maximum(lengths - depth + 1, 0)
    if not windows.any():
        return (np.array([], np.int64),) * 4 + (np.array([], np.uint64),)
    eight = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        part = data[shift : shift + (len(data) - shift) // 8 * 8].view("<u8")
        eight[shift::8] = _mixed(part)
    hashes = eight[:-8] * np.uint64(3)
    hashes += eight[8:]
    del eight
    hashes = _mixed(hashes)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = depth - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    # Numbers of 32 bits do for places in one buffer and take half the memory.
    owner = np.repeat(np.arange(len(lengths), dtype="u4"), windows)
    window = np.arange(len(owner), dtype="u4")
    window += np.repeat((ends - lengths - np.cumsum(windows) + windows).astype("u4"), windows)
    anchor = lowest.astype("u4")[window]
    del lowest
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    count = np.diff(np.append(first, len(anchor)))
    text, begin, place = (x[first].astype(np.int64) for x in (owner, window, anchor))
    return text, begin, count, place, hashes[place]


def anchors_by_block(data: np.ndarray, lengths: np.ndarray, depth: int, size: int) -> tuple[np.ndarray, ...]:
    """As ``anchors``, found for ``size`` windows at a time, which takes less memory.  A run ends with its block."""
    ends = np.cumsum(lengths)
    found = []
    for first in range(0, len(data) - depth + 1, size):
        last = min(first + size + depth - 1, len(data))
        inside = np.clip(ends, first, last) - np.clip(ends - lengths, first, last)
        texts = np.flatnonzero(inside)
        # What stands behind the last window only fills up the last words.
        text, begin, count, place, hashes = anchors(data[first : last + 8], inside[texts], depth)
        found.append((texts[text], begin + first, count, place + first, hashes))
    return tuple(map(np.concatenate, zip(*found)))


def refine(groups: np.ndarray, digit: np.ndarray) -> np.ndarray:
    """One radix pass: number the groups anew so that members also agree in ``digit``."""
    order = np.lexsort((digit, groups))
    g, d = groups[order], digit[order]
    out = np.empty(len(groups), np.int64)
    out[order] = np.cumsum(np.concatenate(([0], (g[1:] != g[:-1]) | (d[1:] != d[:-1]))))
    return out


def smallest(groups: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member the smallest document of its group, and whether the group has others."""
    size = int(groups.max(initial=-1)) + 1
    low, high = np.full(size, np.iinfo("i8").max), np.full(size, np.iinfo("i8").min)
    np.minimum.at(low, groups, docs)
    np.maximum.at(high, groups, docs)
    return low[groups], (low != high)[groups]


def repeated_runs(docs: np.ndarray, counts: np.ndarray, places: np.ndarray, contexts: np.ndarray,
                  depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows also start in a smaller document: run, its first such window, and how many.

    ``contexts`` holds each run's bytes, filled up with zeros, ``places`` where its anchor stands.
    """
    width, flat = contexts.shape[1], _words(contexts.reshape(-1))
    at = np.arange(len(docs))
    groups = np.zeros(len(docs), np.int64)
    for digit in range(0, ANCHOR, 8):
        groups = refine(groups, flat[at * width + places[at] + digit])
        more = smallest(groups, docs[at])[1]
        at, groups = at[more], groups[more]

    # Runs that are equal throughout, as in copies, need no look at their windows.
    whole = refine(refine(groups, places[at]), counts[at])
    for digit in range(0, width - 7, 8):
        whole = refine(whole, flat[at * width + digit])
    copied = docs[at] > smallest(whole, docs[at])[0]
    found = [(at[copied], np.zeros(copied.sum(), np.int64), counts[at[copied]])]

    at, groups = at[~copied], groups[~copied]
    order = np.argsort(groups, kind="stable")
    at, groups = at[order], groups[order]
    total, start = np.cumsum(counts[at]), 0
    while start < len(at):
        end = int(np.searchsorted(total, total[start] + SORTED_WINDOWS, "right"))
        end = max(end, start + 1)
        end = int(np.searchsorted(groups, groups[end - 1], "right"))  # whole groups only
        found.append(_repeated_windows(at[start:end], groups[start:end], docs, counts, places, flat, width, depth))
        start = end
    return tuple(map(np.concatenate, zip(*found)))


def _repeated_windows(runs: np.ndarray, groups: np.ndarray, docs: np.ndarray, counts: np.ndarray, places: np.ndarray,
                      flat: np.ndarray, width: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = counts[runs]
    run = np.repeat(runs, n)
    step = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    groups = refine(np.repeat(groups, n), places[run] - step)
    for digit in [*range(0, depth - 7, 8), depth - 8]:
        more = smallest(groups, docs[run])[1]
        run, step, groups = run[more], step[more], groups[more]
        groups = refine(groups, flat[run * width + step + digit])
    repeated = docs[run] > smallest(groups, docs[run])[0]
    run, step = run[repeated], step[repeated]
    order = np.lexsort((step, run))
    run, step = run[order], step[order]
    first = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (step[1:] != step[:-1] + 1)))[: len(run)])
    return run[first], step[first], np.diff(np.append(first, len(run)))


_FIELDS = (("docs", "<i8"), ("starts", "<i8"), ("counts", "u1"), ("places", "u1"))


def _pack(docs, starts, counts, places, contexts, depth) -> bytes:
    """Runs as compressed bytes: column by column, then the contexts without their filling."""
    from zstandard import ZstdCompressor

    columns = [np.diff(docs, prepend=0), np.diff(starts, prepend=0), counts, places]
    used = np.arange(contexts.shape[1]) < (counts + depth - 1)[:, None]
    # The bytes of a number stand apart, which compresses better.
    raw = [np.ascontiguousarray(c.astype(t)).view("u1").reshape(len(docs), -1).T.tobytes() for c, (_, t) in zip(columns, _FIELDS)]
    return len(docs).to_bytes(4, "little") + ZstdCompressor(level=3).compress(b"".join(raw) + contexts[used].tobytes())


def _unpack(payloads: list[bytes], width: int, depth: int) -> tuple[np.ndarray, ...]:
    """The runs of all payloads, which are used up; contexts go straight to their place, as they take the most memory."""
    sizes = [int.from_bytes(payload[:4], "little") for payload in payloads]
    contexts = np.zeros((sum(sizes), width), "u1")
    columns, end = [], len(contexts)
    for n in reversed(sizes):
        columns.append(_unpack_into(contexts[end - n : end], payloads.pop(), depth))
        end -= n
    return *map(np.concatenate, zip(*reversed(columns))), contexts


def _unpack_into(contexts: np.ndarray, payload: bytes, depth: int) -> tuple[np.ndarray, ...]:
    from zstandard import ZstdDecompressor

    (n, width), data, at, columns = contexts.shape, ZstdDecompressor().decompress(payload[4:]), 0, []
    for _, kind in _FIELDS:
        size = np.dtype(kind).itemsize
        plain = np.frombuffer(data, "u1", n * size, at).reshape(size, n).T
        columns.append(np.ascontiguousarray(plain).view(kind).ravel().astype(np.int64))
        at += n * size
    contexts[np.arange(width) < (columns[2] + depth - 1)[:, None]] = np.frombuffer(data, "u1", offset=at)
    return np.cumsum(columns[0]), np.cumsum(columns[1]), columns[2], columns[3]


def repeated_spans(documents: DataFrame, depth: int = 50) -> DataFrame:
    """Spans ``start`` to ``end`` of bytes of ``doc_id`` that a smaller document holds too; they may overlap.

    Texts of any length are searched in buffers of a few MB, and the number of tasks grows with
    the bytes of text.  A document's copies in one buffer are settled there, so a passage that very
    many documents share reaches its task once for each buffer.
    """
    width = -(-(2 * depth - ANCHOR) // 8) * 8
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 4 * (size // (4 * PART_BYTES) + 1)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
        """Document, place and bytes of texts, long ones cut so that every window is in one piece."""
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                for at in range(0, len(text) - depth + 1, BUFFER_BYTES):
                    yield doc_id, at, text[at : at + BUFFER_BYTES + depth - 1]

    def buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple, tuple]]:
        held, size = [], 0
        for piece in pieces(batches):
            held.append(piece)
            size += len(piece[2])
            if size >= BUFFER_BYTES:
                yield tuple(zip(*held))
                held, size = [], 0
        if held:
            yield tuple(zip(*held))

    @returns_memory
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, places, texts in buffers(batches):
            lengths = np.array([len(t) for t in texts])
            data = np.frombuffer(b"".join(texts) + bytes(width), "u1")
            text, start, count, anchor, hashes = anchors_by_block(data, lengths, depth, ANCHORED_BYTES)
            docs = np.array(ids)[text]
            begins = start - (np.cumsum(lengths) - lengths - np.array(places))[text]
            contexts = np.lib.stride_tricks.sliding_window_view(data, width)[start]
            for column in range(depth, width):
                contexts[count + depth - 1 <= column, column] = 0
            place = anchor - start
            settled = _settled(docs, count, place, hashes, contexts)
            if settled.any():
                # Any negative part will do; one for each buffer spreads them over the tasks.
                spread_to = -1 - int(_mixed(docs[:1].astype("u8"))[0] >> np.uint64(32)) % parts
                yield pa.record_batch([pa.array([spread_to], pa.int32()), pa.array([np.stack(
                    (docs, begins, begins + count + depth - 1))[:, settled].astype("<i8").tobytes()])], ["part", "runs"])
            part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            part[settled] = parts
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(p, _pack(*(c[order[a:b]] for c in (docs, begins, count, place, contexts)), depth))
                    for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            if rows:
                yield pa.record_batch([pa.array([p for p, _ in rows], pa.int32()), pa.array([r for _, r in rows])],
                                      ["part", "runs"])

    @returns_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[tuple]] = {}
        out = lambda *columns: pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])
        for batch in batches:
            for part, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part < 0:
                    yield out(*np.frombuffer(payload, "<i8").reshape(3, -1))
                else:
                    runs.setdefault(part, []).append(payload)
        for payloads in runs.values():
            docs, begins, counts, places, contexts = _unpack(payloads, width, depth)
            run, first, n = repeated_runs(docs, counts, places, contexts, depth)
            yield out(docs[run], begins[run] + first, begins[run] + first + n + depth - 1)

    dealt = documents.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(spread, "part int, runs binary")
    return dealt.repartition(parts // 4, "part").mapInArrow(find, "doc_id long, start long, end long")


def _settled(docs, counts, places, hashes, contexts) -> np.ndarray:
    """Runs whose whole context a smaller document in the same buffer has as well."""
    order = np.lexsort((docs, places, counts, hashes))
    same = np.ones(len(docs) - 1, bool)
    # Column by column, as a sorted copy of all contexts would double their memory.
    for column in (hashes, places * 256 + counts, *contexts.view("u8").T):
        column = column[order]
        same &= column[1:] == column[:-1]
    group = np.cumsum(np.concatenate(([0], ~same)))
    out = np.zeros(len(docs), bool)
    out[order] = docs[order] > smallest(group, docs[order])[0]
    return out


def without_repeats(documents: DataFrame, depth: int = 50, as_text: bool = False) -> DataFrame:
    """Every row of ``doc_id`` and ``text`` as UTF-8 without the bytes that a smaller document has too.

    Adds ``kept`` (binary; a cut may part a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of gaps.  A null text is empty.
    Columns of those names in ``documents`` give way.  Windows are judged on the
    texts as given and never cross documents; rows that share a ``doc_id`` don't
    count as repeats of each other.  A row without ``doc_id`` comes neither before
    nor after others: it keeps its whole text, and no other row loses text to it.
    With ``as_text``, ``kept`` is a string, without what is left of characters that a cut has parted.
    """
    spans = stored_table(documents.sparkSession, "repeated-spans", repeated_spans(documents, depth)).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    joined = documents.join(spans, F.col("doc_id") == F.col("_doc"), "left")

    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    kind, result = ("string", lambda data: data.decode("utf-8", "ignore")) if as_text else ("binary", bytes)

    def cut_text(text: str | None, start: np.ndarray | None, end: np.ndarray | None) -> tuple[bytes | str, int, int, int]:
        data = (text or "").encode("utf-8")
        if start is None:
            return result(data), len(data), 0, 0
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        gap = np.flatnonzero(start[1:] > end[:-1])
        start, end = start[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
        return result(kept), len(data), len(data) - len(kept), len(start)

    # Texts are made here, not in a step after it, as each such step takes a Python worker more for every task.
    @F.pandas_udf(f"kept {kind}, n_bytes long, n_removed long, n_spans long")
    @returns_memory
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            yield pd.DataFrame(map(cut_text, texts, starts, ends), columns=added)

    # Spark would cut again for each filter on the result if it took this for deterministic.
    cut = cut.asNondeterministic()
    return joined.select(*[documents[c] for c in documents.columns if c not in added],
                         cut(documents["text"], joined["_spans.start"], joined["_spans.end"]).alias("_cut")).select("*", "_cut.*").drop("_cut")
