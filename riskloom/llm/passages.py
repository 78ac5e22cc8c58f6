"""Repeated passages: every byte covered by a string of fixed length that also starts earlier.

The suffixes of all texts would be far more than the texts themselves, so they are thinned out first,
without losing a repeat. In each string of ``WIDTH`` bytes one place is picked by its content alone: the
start of the ``ANCHOR`` bytes with the smallest hash. Neighbouring strings mostly share their place and
form a run, and equal strings have equal places. Runs are what travels and is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.idfilter import id_filter, may_hold, places
from riskloom.llm.shingles import chunks, mix, prefix_hashes, text_bytes
from riskloom.llm.storage import stored

WIDTH = 100
ANCHOR = 24
#: Documents whose runs share a bucket, about.
PER_BUCKET = 2000
FILTER_BITS = 26
#: Different runs with one anchor, beyond which their strings are dealt one by one.
COPIES = 5000
U = np.uint64


def find_runs(raw: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor, within each text.

    ``start`` is the first string's place in ``raw``, ``count`` the number of strings, ``anchor`` and
    ``whole`` hash the anchor's bytes and all bytes of the run.
    """
    fields = "start", "count", "at", "anchor", "whole"
    if len(raw) < WIDTH:
        return {name: np.zeros(0, np.int64 if k < 3 else U) for k, name in enumerate(fields)}
    sums, back = prefix_hashes(raw)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(raw) - ANCHOR + 1])
    least = (hashes >> U(32) << U(32)) | np.arange(len(hashes), dtype=U)
    width, reach = WIDTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: len(least) - width + reach], least[width - reach :])
    first, last = ends[:-1], ends[1:] - WIDTH + 1
    long = last > first
    step = np.zeros(len(raw) + 1, np.int8)
    np.add.at(step, first[long], 1)
    np.add.at(step, last[long], -1)
    inside = np.cumsum(step[: len(least)], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[first[long]] = True
    start = np.flatnonzero(new)
    upto = np.append(start[1:], len(least))
    stop = last[np.searchsorted(ends, start, "right") - 1]
    count = np.minimum(upto, stop) - start
    at = (least[start] & U(0xFFFFFFFF)).astype(np.int64)
    whole = mix((sums[start + count - 1 + WIDTH] - sums[start]) * back[start] ^ mix((count * 128 + at - start).astype(U)))
    return dict(zip(fields, (start, count, at, hashes[at], whole)))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """(bytes, runs) of each part of a batch; runs also have their document's ``id`` and ``place`` in it."""
    for part in chunks(batch):
        raw, ends = text_bytes(part.column("text"))
        runs = find_runs(raw, ends)
        row = np.searchsorted(ends, runs["start"], "right") - 1
        runs["id"], runs["place"] = part.column("id").to_numpy()[row], runs["start"] - ends[row]
        yield raw, runs


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with each column's values as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    out = [pa.array(found.astype(np.int64))]
    for values in columns.values():
        values = values[order]
        out.append(pa.array([v.tobytes() for v in np.split(values, first[1:])] if len(found) else [], pa.binary()))
    return pa.RecordBatch.from_arrays(out, ["bucket", *columns])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _earlier(*keys: np.ndarray, id: np.ndarray, place: np.ndarray) -> np.ndarray:
    """True for each item with an equal one, by all keys, in an earlier document or at an earlier place."""
    order = np.lexsort((place, id, *reversed(keys)))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(order), bool)
    out[order[1:][same]] = True
    return out


def _repeated_anchors(rows: DataFrame, buckets: int) -> np.ndarray:
    """Filter of the anchors that occur more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = np.sort(np.concatenate([np.zeros(0, U), *(runs["anchor"] for _, runs in _runs(batch))]))
            third = np.zeros(len(anchors), bool)
            third[2:] = anchors[2:] == anchors[:-2]
            anchors = anchors[~third]
            yield _packed(places(anchors, FILTER_BITS) // ((1 << FILTER_BITS) // buckets), {"anchor": anchors})

    def mark(table: pa.Table) -> pa.Table:
        anchors = np.sort(_unpacked(table, "anchor", U))
        place = np.unique(places(anchors[1:][anchors[1:] == anchors[:-1]], FILTER_BITS))
        first = table["bucket"][0].as_py() * ((1 << FILTER_BITS) // buckets)
        bits = np.zeros((1 << FILTER_BITS) // buckets, np.uint8)
        bits[place - first] = 1
        return pa.table({"first": [first // 8], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = rows.mapInArrow(find, "bucket long, anchor binary").groupBy("bucket").applyInArrow(mark, "first long, bits binary").toArrow()
    words = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for first, bits in zip(found["first"].to_pylist(), found["bits"].to_pylist()):
        words[first : first + len(bits)] = np.frombuffer(bits, np.uint8)
    return words.view(np.int64)


def _run_key(runs: dict[str, np.ndarray]) -> np.ndarray:
    return mix(runs["id"].astype(np.int64).view(U) ^ mix(runs["place"].astype(np.int64).view(U))).view(np.int64)


SPANS = "id long, first long, last long"


def _sorted_runs(rows: DataFrame, anchors: np.ndarray, buckets: int) -> DataFrame:
    """Runs with a repeated anchor: spans that repeat as a whole, keys of the first ones still to be judged, and
    anchors that more than COPIES of these have."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    names = {"anchor": U, "whole": U, "id": np.int64, "place": np.int32, "count": np.uint8}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: list[dict[str, np.ndarray]] = [{name: np.zeros(0, kind) for name, kind in names.items()}]
            for _, runs in _runs(batch):
                hit = may_hold(shared.value, runs["anchor"])
                kept.append({name: runs[name][hit].astype(kind) for name, kind in names.items()})
            runs = {name: np.concatenate([k[name] for k in kept]) for name in names}
            yield _packed((runs["anchor"] % U(buckets)).astype(np.int64), runs)

    def judge(table: pa.Table) -> pa.Table:
        runs = {name: _unpacked(table, name, kind) for name, kind in names.items()}
        again = _earlier(runs["anchor"], runs["whole"], id=runs["id"], place=runs["place"])
        fresh = np.flatnonzero(~again)
        anchors, which, times = np.unique(runs["anchor"][fresh], return_inverse=True, return_counts=True)
        common = pa.array(anchors[times > COPIES].view(np.int64))
        fresh = fresh[times[which] > 1]
        place = runs["place"].astype(np.int64)
        open_ = {"id": runs["id"][fresh], "place": place[fresh]}
        spans = [pa.array(v) for v in (runs["id"][again], place[again], place[again] + runs["count"][again] - 1 + WIDTH)]
        parts = {"id": spans[0], "first": spans[1], "last": spans[2], "run": pa.array(_run_key(open_)), "common": common}
        sizes = {"id": len(spans[0]), "run": len(fresh), "common": len(common)}
        belongs = {"first": "id", "last": "id"}
        return pa.table({name: pa.chunked_array([part if belongs.get(name, name) == k else pa.nulls(n, pa.int64()) for k, n in sizes.items()]) for name, part in parts.items()})

    packed = "bucket long, anchor binary, whole binary, id binary, place binary, count binary"
    return rows.mapInArrow(find, packed).groupBy("bucket").applyInArrow(judge, f"{SPANS}, run long, common long")


def _lead(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    return raw[at[:, None] + np.arange(8)].copy().view(">u8").ravel().astype(U)


def _common_strings(rows: DataFrame, open_runs: np.ndarray, common: np.ndarray) -> DataFrame:
    """Spans of the strings that also start earlier, in the open runs with a common anchor.

    A passage in very many documents has as many different runs at its edges, where it meets their own
    text. Each string is a row here and is compared with the first of its equals, which a partial
    aggregate finds, so no task holds all runs of an anchor.
    """
    shared = rows.sparkSession.sparkContext.broadcast((open_runs, common))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, anchors = shared.value
        for batch in batches:
            for raw, runs in _runs(batch):
                hit = np.flatnonzero(np.isin(runs["anchor"], anchors))
                hit = hit[may_hold(wanted, _run_key({name: runs[name][hit] for name in ("id", "place")}))]
                if not len(hit):
                    continue
                count = runs["count"][hit]
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(runs["start"][hit], count) + turn
                sums, back = prefix_hashes(raw)
                string = (sums[at + WIDTH] - sums[at]) * back[at]
                found = _lead(raw, at).view(np.int64), string.view(np.int64), np.repeat(runs["id"][hit], count), np.repeat(runs["place"][hit], count) + turn
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in found], ["lead", "string", "id", "first"])

    strings = stored(rows.mapInArrow(find, "lead long, string long, id long, first long"))
    firsts = strings.groupBy("lead", "string").agg(F.min(F.struct("id", "first")).alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = strings.join(firsts, ["lead", "string"]).where(F.struct("id", "first") != F.col("least"))
    return again.select("id", "first", (F.col("first") + WIDTH).alias("last"))


def _sorted_suffixes(rows: DataFrame, open_runs: np.ndarray, common: np.ndarray, buckets: int) -> DataFrame:
    """Spans of the strings in the open runs that also start earlier, except for runs with a common anchor.

    Runs are dealt by the leading bytes of their anchors' suffixes, at splitters sampled from them, so
    runs with equal anchors never lie in different buckets. A bucket sorts all suffixes that start in
    its runs by their leading bytes, then, among equal ones, by a hash of the string; each is compared
    with the one before it.
    """
    shared = rows.sparkSession.sparkContext.broadcast((open_runs, common))

    def wanted(runs: dict[str, np.ndarray]) -> np.ndarray:
        open_, anchors = shared.value
        return may_hold(open_, _run_key(runs)) & ~np.isin(runs["anchor"], anchors)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, runs in _runs(batch):
                hit = wanted(runs)
                yield pa.RecordBatch.from_arrays([pa.array((_lead(raw, runs["at"][hit]) >> U(1)).astype(np.int64))], ["lead"])

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PER_BUCKET).mapInArrow(leads, "lead long").toArrow()["lead"].to_numpy()
    cuts = np.unique(np.quantile(sample, np.linspace(0, 1, buckets + 1)[1:-1], method="nearest")) if len(sample) else np.zeros(0, np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, runs in _runs(batch):
                hit = wanted(runs)
                start, count = runs["start"][hit], runs["count"][hit]
                bucket = np.searchsorted(cuts, (_lead(raw, runs["at"][hit]) >> U(1)).astype(np.int64), "right")
                order = np.argsort(bucket, kind="stable")
                size = (count + WIDTH - 1)[order]
                upto = np.cumsum(size)
                text = raw[np.repeat(start[order] - upto + size, size) + np.arange(size.sum())]
                out = _packed(bucket, {"id": runs["id"][hit], "place": runs["place"][hit].astype(np.int32), "count": count.astype(np.uint8)})
                edges = np.searchsorted(bucket[order], out.column("bucket").to_numpy(), "right")
                parts = np.split(text, upto[edges - 1][:-1]) if len(edges) else []
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array([p.tobytes() for p in parts], pa.binary())], [*out.schema.names, "text"])

    def judge(table: pa.Table) -> pa.Table:
        raw, ids, place = _unpacked(table, "text", np.uint8), _unpacked(table, "id", np.int64), _unpacked(table, "place", np.int32)
        count = _unpacked(table, "count", np.uint8).astype(np.int64)
        size = count + WIDTH - 1
        run = np.repeat(np.arange(len(count)), count)
        turn = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        at = (np.cumsum(size) - size)[run] + turn
        sums, back = prefix_hashes(raw)
        string = (sums[at + WIDTH] - sums[at]) * back[at]
        owner, start = ids[run], place[run].astype(np.int64) + turn
        again = _earlier(_lead(raw, at), string, id=owner, place=start)
        edge = np.ones(len(run) + 1, bool)
        edge[1:-1] = (run[1:] != run[:-1]) | (again[1:] != again[:-1])
        cut = np.flatnonzero(edge)
        first, last = cut[:-1][again[cut[:-1]]], (cut[1:] - 1)[again[cut[:-1]]]
        return pa.table({"id": owner[first], "first": start[first], "last": start[last] + WIDTH})

    return rows.mapInArrow(find, "bucket long, id binary, place binary, count binary, text binary").groupBy("bucket").applyInArrow(judge, SPANS)


def repeated_spans(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(id, spans): for each text with repeats, byte ranges [first, last) covered by a string of WIDTH
    bytes that also starts in a document with a smaller key, or earlier in the same one. Ranges may
    overlap."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    buckets = 1 << min(20, max(4, (df.count() // PER_BUCKET).bit_length()))
    runs = stored(_sorted_runs(rows, _repeated_anchors(rows, buckets), buckets))
    open_runs = id_filter(runs.where("run is not null"), "run", FILTER_BITS)
    common = runs.where("common is not null").select("common").toArrow()["common"].to_numpy().view(U)
    spans = runs.where("id is not null").select("id", "first", "last").unionByName(_sorted_suffixes(rows, open_runs, common, buckets))
    if len(common):
        spans = spans.unionByName(_common_strings(rows, open_runs, common))
    return spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the text by what is left of it: n_bytes, n_removed, n_spans, kept (binary).

    Passages are judged on the input, not on what is left of it. Null and empty texts have no bytes. A
    cut may fall within a character that takes several bytes.
    """
    spans = repeated_spans(df, key, text).withColumnRenamed("id", "_id")
    joined = df.join(spans, F.col(key) == F.col("_id"), "left").drop("_id")
    new = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    rest = [c for c in df.columns if c != text and c not in new]
    schema = df.select(*rest, *(F.lit(None).cast(kind).alias(name) for name, kind in new.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for value, cuts in zip(batch.column(text), batch.column("spans")):
                data, done, runs, left = (value.as_py() or "").encode(), 0, 0, []
                if cuts.is_valid:
                    first, last = (cuts.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(first)
                    first, last = first[order], np.maximum.accumulate(last[order])
                    new_run = np.append(True, first[1:] > last[:-1])
                    ends = last[np.append(np.flatnonzero(new_run)[1:] - 1, len(last) - 1)]
                    for a, b in zip(first[new_run].tolist(), ends.tolist()):
                        left.append(data[done:a])
                        done, runs = b, runs + 1
                left.append(data[done:])
                kept.append(b"".join(left))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                counts.append(runs)
            found = [pa.array(v, pa.int64()) for v in (sizes, removed, counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *found, pa.array(kept, pa.binary())], [*rest, *new])

    return joined.mapInArrow(run, schema)
