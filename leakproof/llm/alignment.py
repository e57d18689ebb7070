"""Aligns the tokens of two tokenizers over a corpus and counts which go together.

Both encode each text.  Where tokens of both end at the same byte, the text is cut into groups, and
each token of one side is linked with each of the other in its group.  A pair of ids counts once for
each document that links it; the pairs with the highest count of an id show what it corresponds to.

There are more links than fit into memory, so they are counted externally.  Tasks sort what they
have found by pair and document, cut it into parts by the first side's id, and write each part as a
compressed run.  The runs of a part are merged through a heap, ``FAN_IN`` at a time, until one table
of pairs is left for each part; as it is in order of the first id, an id's highest count is at hand
when its pairs end.  The runs are then read once more against that table, and every document gets
back what its links have come to.  A table is bounded by the two vocabularies, and a frequent token's
runs are spread over many tasks.

Defined results: null and empty texts have no tokens, nor do those that a tokenizer doesn't keep
whole; strings that look like special tokens are ordinary text; rows that repeat an id are documents
of their own; an empty table gives an empty result.  Only ``doc_id`` and ``text`` are looked at.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.storage import written
from leakproof.llm.tokens import ByteTokenizer

PARTS = 32
FAN_IN = 128
RUN_LINKS = 1 << 22        # links that a task holds before it writes a run
CHUNK_RUNS = 16            # runs that one task gives back to their documents
_SLICE_CHARS = 1 << 19     # characters encoded at a time, or one text
_LINKS = 1 << 22           # links made at a time
_SPREAD = 40503            # odd, so that multiplying by it only reorders ids; neighbours go to different parts

_DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, first all lowest bytes, then the next."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<u8").ravel().astype(np.int64)


class _Side:
    """Token ids of many texts, one after the other."""

    def __init__(self, encoded: list[np.ndarray], lengths: np.ndarray) -> None:
        self.sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.ids = np.concatenate(encoded).astype(np.int64) if encoded else np.empty(0, np.int64)
        self.ends = np.cumsum(lengths[self.ids])

    def group(self, cuts: np.ndarray) -> None:
        self.of = np.searchsorted(cuts, self.ends)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.of, minlength=len(cuts)))])


class _Aligner:
    def __init__(self, ranks: bytes, model: bytes) -> None:
        import sentencepiece

        self.bytes_bpe = ByteTokenizer(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.pieces.get_piece_size()
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(map(self.pieces.id_to_piece, range(n)))]
        self.lengths_b = np.fromiter(map(len, self.piece_bytes), np.int64, n)
        self.lengths_a = np.zeros(self.bytes_bpe.n_vocab, np.int64)
        for token, i in self.bytes_bpe.tokens.items():
            self.lengths_a[i] = len(token)
        self.bits_a, self.bits_b = (max(1, (len(x) - 1).bit_length()) for x in (self.lengths_a, self.lengths_b))
        # Each id followed by what can come after it: another of its side, the other side, the next group.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.lengths_a), n))], object)

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's figures, and its links: the text's index, the pair, and how often it occurs."""
        led = [" " + t for t in texts]
        b = [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        whole = [bool(t) and b"".join(map(self.piece_bytes.__getitem__, ids.tolist())) == x.encode() for t, x, ids in zip(texts, led, b)]
        figures = [(0, 0, 0, 0, "")] * len(texts)
        at = np.flatnonzero(whole)
        if not len(at):
            return figures, at, at, at
        side_a, side_b = _Side([self.bytes_bpe.encode(led[i]) for i in at], self.lengths_a), _Side([b[i] for i in at], self.lengths_b)
        cuts = np.intersect1d(side_a.ends, side_b.ends, assume_unique=True)
        side_a.group(cuts)
        side_b.group(cuts)
        ends_a, ends_b = np.cumsum(side_a.sizes), np.cumsum(side_b.sizes)
        groups = np.concatenate([[0], side_a.of[ends_a - 1] + 1])
        linked = np.diff(side_a.first) * np.diff(side_b.first)
        texts_links = np.add.reduceat(linked, groups[:-1])

        # Ids in the order of their groups, first side before second.
        order = np.empty(len(side_a.ids) + len(side_b.ids), np.int64)
        width = len(self.names) // 3
        order[np.arange(len(side_a.ids)) + side_b.first[side_a.of]] = side_a.ids + width * (np.arange(1, len(side_a.ids) + 1) == side_a.first[side_a.of + 1])
        order[np.arange(len(side_b.ids)) + side_a.first[side_b.of + 1]] = side_b.ids + 2 * width * (np.arange(1, len(side_b.ids) + 1) == side_b.first[side_b.of + 1])
        names, start = self.names[order].tolist(), 0
        for k, (i, end) in enumerate(zip(at.tolist(), (ends_a + ends_b).tolist())):
            digest = hashlib.sha256("".join(names[start:end])[:-1].encode()).hexdigest()
            figures[i] = (int(side_a.sizes[k]), int(side_b.sizes[k]), int(groups[k + 1] - groups[k]), int(texts_links[k]), digest)
            start = end
        owner, pair, times = self._links(side_a, side_b, linked)
        return figures, at[np.searchsorted(groups, owner, "right") - 1], pair, times

    def _links(self, a: _Side, b: _Side, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, pair and number of occurrences of all links, repeats within a group put together if that saves much."""
        of_a, ids_a, of_b, ids_b, first_b = a.of, a.ids, b.of, b.ids, b.first
        times_a, times_b = np.ones_like(ids_a), np.ones_like(ids_b)
        if linked.max() > 1 << 12:
            once_a, times_a = np.unique(of_a << 32 | ids_a, return_counts=True)
            once_b, times_b = np.unique(of_b << 32 | ids_b, return_counts=True)
            of_a, ids_a, of_b, ids_b = once_a >> 32, once_a & 0xFFFFFFFF, once_b >> 32, once_b & 0xFFFFFFFF
            first_b = np.concatenate([[0], np.cumsum(np.bincount(of_b, minlength=len(linked)))])
        spread = (ids_a * _SPREAD & (1 << self.bits_a) - 1) << self.bits_b
        partners = np.diff(first_b)[of_a]
        done, parts = np.cumsum(partners), []
        for start in range(0, int(done[-1]), _LINKS):
            # Links are numbered by their first side's token; each block makes a stretch of them.
            number = np.arange(start, min(start + _LINKS, int(done[-1])))
            left = np.searchsorted(done, number, "right")
            right = first_b[of_a[left]] + number - (done - partners)[left]
            parts.append(_combined(of_a[left], spread[left] | ids_b[right], times_a[left] * times_b[right]) if len(done) < done[-1] // 64
                         else (of_a[left], spread[left] | ids_b[right], times_a[left] * times_b[right]))
        return tuple(map(np.concatenate, zip(*parts)))


def _combined(owner: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by pair and owner, with the occurrences of equal ones added up."""
    order = np.lexsort((owner, pair))
    owner, pair, times = owner[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])))[:len(pair)]
    return owner[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def _runs(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: documents with their figures, and runs with the links of many of them."""
    aligner = _Aligner(ranks, model)
    run, n_docs, held = TaskContext.get().partitionId() << 32, 0, []
    columns = lambda n, values: pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run_rows() -> pa.RecordBatch:
        doc, pair, times = _combined(*map(np.concatenate, zip(*held)))
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        # Documents of a pair ascend, so steps between them are small.
        steps = np.diff(doc, prepend=0)
        steps[first] = doc[first]
        part = pair[first] >> (aligner.bits_a + aligner.bits_b - PARTS.bit_length() + 1)
        edges = np.searchsorted(part, np.arange(PARTS + 1))
        ends = np.append(first, len(pair))
        rows = {name: [] for name in ("part", "run", "pairs", "docs", "steps", "times")}
        for p, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                links = slice(ends[a], ends[b])
                for name, value in zip(rows, (p, run, _packed(np.diff(pair[first[a:b]], prepend=0)), _packed(np.diff(ends[a:b + 1])), _packed(steps[links]), _packed(times[links]))):
                    rows[name].append(value)
        return columns(len(rows["part"]), rows)

    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ends, start = np.cumsum([len(t) for t in texts]), 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _SLICE_CHARS)))
            figures, doc, pair, times = aligner.align(texts[start:end])
            yield columns(end - start, {"doc_id": batch.column(0).slice(start, end - start), "run": np.full(end - start, run), "slot": np.arange(n_docs, n_docs + end - start),
                                        **dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*figures)))})
            if len(doc):
                held.append((doc + n_docs, pair, times))
            n_docs, start = n_docs + end - start, end
            if sum(len(x[0]) for x in held) >= RUN_LINKS:
                yield run_rows()
                run, n_docs, held = run + 1, 0, []
    if held:
        yield run_rows()


def _merge(runs: pa.Table) -> pa.Table:
    """One run of pairs and their numbers of documents from several."""
    streams = [zip(np.cumsum(_unpacked(p)).tolist(), _unpacked(d).tolist()) for p, d in zip(runs.column("pairs").to_pylist(), runs.column("docs").to_pylist())]
    pairs, docs, last = [], [], None
    for pair, n in heapq.merge(*streams):
        if pair == last:
            docs[-1] += n
        else:
            pairs.append(pair)
            docs.append(n)
            last = pair
    return pa.table({"part": runs.column("part").slice(0, 1), "run": runs.column("run").slice(0, 1), "pairs": pa.array([_packed(np.diff(pairs, prepend=0))], pa.binary()),
                     "docs": pa.array([_packed(np.array(docs))], pa.binary())})


def pair_counts(runs: DataFrame) -> DataFrame:
    """One row for each part: all of its pairs, and how many documents link each."""
    merged, n = runs.select("part", "run", "pairs", "docs"), runs.select("run").distinct().count()
    while True:
        n = -(-n // FAN_IN)
        merged = written(merged.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(max(1, n)))).applyInArrow(
            _merge, "part int, run bigint, pairs binary, docs binary"), "merged-runs")
        if n <= 1:
            return merged


def _give_back(runs: pa.Table, counts: pa.Table, bits_b: int) -> pa.Table:
    """For each run what its documents' links come to, as far as this part goes."""
    pairs, docs = np.cumsum(_unpacked(counts.column("pairs")[0].as_py())), _unpacked(counts.column("docs")[0].as_py())
    first = np.flatnonzero(np.append(True, np.diff(pairs >> bits_b) > 0))
    highest = np.repeat(np.maximum.reduceat(docs, first), np.diff(np.append(first, len(pairs)))) == docs
    out = {"run": [], "best": [], "sums": []}
    for row in runs.to_pylist():
        sizes, times = _unpacked(row["docs"]), _unpacked(row["times"])
        at = np.searchsorted(pairs, np.cumsum(_unpacked(row["pairs"])))
        begin = np.cumsum(sizes) - sizes
        doc = np.cumsum(_unpacked(row["steps"]))
        doc -= np.repeat(np.append(0, doc)[begin], sizes)
        best, sums = np.zeros(doc.max() + 1, np.int64), np.zeros(doc.max() + 1, np.int64)
        np.add.at(best, doc, times * np.repeat(highest[at], sizes))
        np.add.at(sums, doc, times * np.repeat(docs[at], sizes))
        for name, value in zip(out, (row["run"], _packed(best), _packed(sums))):
            out[name].append(value)
    return pa.table(out, schema=pa.schema({"run": pa.int64(), "best": pa.binary(), "sums": pa.binary()}))


def _added(docs: pa.Table, given: pa.Table) -> pa.Table:
    """A run's documents with what all parts have given back."""
    slots = docs.column("slot").to_numpy()
    out = docs.drop_columns(["run", "slot"])
    for name, column in (("n_best", "best"), ("count_sum", "sums")):
        total = np.zeros(slots.max(initial=-1) + 1, np.int64)
        for part in map(_unpacked, given.column(column).to_pylist()):
            total[:len(part)] += part
        out = out.append_column(name, pa.array(total[slots]))
    return out


def linked_runs(docs: DataFrame, ranks_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """The documents with their own figures, and the runs of their links, both stored.

    ``ranks_path`` is a byte-level vocabulary of base64 tokens and ranks, ``model_path`` a sentencepiece
    model that puts a space before each text; the first side's texts get one too.
    """
    with open(ranks_path, "rb") as f, open(model_path, "rb") as g:
        ranks, model = f.read(), g.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    empty = docs.sparkSession.createDataFrame([], f"doc_id {kind}, run bigint, slot bigint, {_DOCUMENT}, part int, pairs binary, docs binary, steps binary, times binary")
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(empty.schema)
    stored = written(docs.select("doc_id", "text").mapInArrow(lambda batches: _runs(batches, ranks, model, schema), empty.schema), "linked-runs")
    return stored.filter("part is null").select(*empty.columns[:8]), stored.filter("part is not null").select("part", "run", *empty.columns[9:])


def align(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """For each document its tokens on both sides, groups and links, and how its links stand in the corpus.

    ``n_best`` counts the links whose pair is the first id's most frequent, ties included, ``count_sum``
    adds up the documents that share each link, and ``groups_sha256`` is the hash of the aligned ids.
    """
    import sentencepiece

    with_figures, runs = linked_runs(docs, ranks_path, model_path)
    bits_b = max(1, (sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size() - 1).bit_length())
    counts = pair_counts(runs)
    chunk = F.pmod(F.xxhash64("run"), F.lit(-(-runs.select("run").distinct().count() // CHUNK_RUNS) or 1)).alias("chunk")
    runs = runs.withColumn("chunk", chunk)
    asked = counts.drop("run").join(runs.select("part", F.col("chunk").alias("for")).distinct(), "part")
    given = runs.groupBy("part", "chunk").cogroup(asked.groupBy("part", "for")).applyInArrow(
        lambda a, b: _give_back(a, b, bits_b), "run bigint, best binary, sums binary")
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in with_figures.schema if f.name not in ("run", "slot")]
    return with_figures.groupBy("run").cogroup(given.groupBy("run")).applyInArrow(_added, ", ".join([*columns, "n_best bigint", "count_sum bigint"]))
