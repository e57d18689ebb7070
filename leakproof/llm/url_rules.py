"""Allows or blocks URLs by rules on host and path.

A rule such as ``example.org/en/1`` fits every URL on that host or a subdomain of it whose path
starts with the rule's.  All rules go into one sorted array of 64-bit digests, with their strings
beside it.  The array is a file that every executor fetches once and maps into memory, so its tasks
share it and only touched pages are loaded.  A batch of URLs is probed with one vectorised binary
search for each form that a rule on it could have, and each digest found is confirmed against the
stored string, so that a collision can't block anything.

Defined results: the longest fitting rule wins, of equally long ones that with the longer host; a
URL that no rule fits gets the default verdict; a null URL, or one without ``://``, has an empty
host and path, which no rule fits; repeated rows are judged alike, and the last of repeated rules
holds.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.session import fresh_path

VERDICTS = ("allow", "block")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, then the path up to a query or fragment."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def build_index(rules: Iterable[tuple[str, str]]) -> bytes:
    """The index file: counts, path lengths, sorted digests, string offsets, verdicts, strings.

    ``rules`` are pairs of a verdict and a host with its path.  All numbers but the verdicts take
    eight bytes, so each part can be mapped as it lies.
    """
    verdicts = {rule.encode(): VERDICTS.index(verdict) for verdict, rule in rules}
    ranked = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in verdicts)
    strings = [rule for _, rule in ranked]
    lengths = sorted({len(rule) - rule.index(b"/") for rule in strings})
    return b"".join([
        struct.pack("<2q", len(ranked), len(lengths)), np.array(lengths, "<i8").tobytes(),
        np.array([key for key, _ in ranked], "<u8").tobytes(),
        np.cumsum([0, *map(len, strings)]).astype("<i8").tobytes(),
        bytes(verdicts[rule] for rule in strings), *strings])


class RuleIndex:
    """The mapped file."""

    def __init__(self, path: str):
        self.data = np.memmap(path, np.uint8, "r")
        n, n_lengths = self.data[:16].view("<i8")
        at = 16
        self.path_lengths = self.data[at:at + 8 * n_lengths].view("<i8").tolist()
        at += 8 * n_lengths
        self.keys = self.data[at:at + 8 * n].view("<u8")
        at += 8 * n
        self.offsets = self.data[at:at + 8 * (n + 1)].view("<i8")
        at += 8 * (n + 1)
        self.verdicts = self.data[at:at + n]
        self.strings = self.data[at + n:]

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """For each string the number of the rule that is equal to it, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        found = np.searchsorted(self.keys, keys)
        out = np.full(len(wanted), -1)
        hits = np.flatnonzero(found < len(self.keys))
        for i in hits[self.keys[found[hits]] == keys[hits]]:
            # Rules with one digest lie side by side.
            for rule in range(found[i], len(self.keys)):
                if self.keys[rule] != keys[i]:
                    break
                if self.string(rule) == wanted[i]:
                    out[i] = rule
        return out

    def string(self, rule: int) -> bytes:
        return self.strings[self.offsets[rule]:self.offsets[rule + 1]].tobytes()


def _judge(batches: Iterator[pa.RecordBatch], name: str, default: str) -> Iterator[pa.RecordBatch]:
    index = RuleIndex(SparkFiles.get(name))
    for batch in batches:
        hosts = [x.encode() for x in batch.column("host").to_pylist()]
        paths = [x.encode() for x in batch.column("path").to_pylist()]
        best = np.full(len(hosts), -1)
        rank = np.zeros((len(hosts), 2), np.int64)    # length of the rule, then of its host
        rows = [(i, host) for i, host in enumerate(hosts) if host]
        while rows:
            for length in index.path_lengths:
                probes = [(i, host) for i, host in rows if len(paths[i]) >= length]
                found = index.find([host + paths[i][:length] for i, host in probes])
                for k in np.flatnonzero(found >= 0):
                    i, host = probes[k]
                    if (size := (len(host) + length, len(host))) > tuple(rank[i]):
                        best[i], rank[i] = found[k], size
            rows = [(i, host[host.index(b".") + 1:]) for i, host in rows if b"." in host]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([index.string(r).decode() if r >= 0 else None for r in best], pa.string()),
             pa.array([VERDICTS[index.verdicts[r]] if r >= 0 else default for r in best], pa.string())],
            names=[*batch.schema.names, "rule", "verdict"])


def _publish(spark, index: bytes) -> str:
    """Writes the index to the shared work folder and has each executor fetch it when first needed."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{fresh_path(spark, 'url-rules')}/{name}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        for i in range(0, len(index), 1 << 22):
            out.write(bytearray(index[i:i + (1 << 22)]))
    finally:
        out.close()
    spark.sparkContext.addFile(target.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], key: str = "page_id", default: str = "allow") -> DataFrame:
    """``key``, host, path, the rule that decides or null, and the verdict, for every row of ``pages``."""
    name = _publish(pages.sparkSession, build_index(rules))
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    kind = parts.schema[key].dataType.simpleString()
    return parts.mapInArrow(lambda batches: _judge(batches, name, default),
                            f"`{key}` {kind}, host string, path string, rule string, verdict string")
