"""A two-level index from URLs to captures, for range reads on shared storage.

Key-value lines are sorted by key and range-partitioned into shards. Each shard is a file of
compressed blocks, followed by a sparse block index with the first key of each block. A lookup finds
its shards in a small table of key ranges, searches the block index, then reads and searches the
candidate blocks. All three steps use binary search. Keys start with the reversed host, so a prefix
lookup finds all captures of a site in the same way.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    explode,
    lit,
    regexp_replace,
    reverse,
    sha2,
    split,
    substring,
    when,
)

from tablesync.llm.files import GzipMemberReader, GzipMemberWriter
from tablesync.llm.urls import url_host
from tablesync.session import get_shuffle_partitions
from tablesync.sources.folders import Folder

# Longer keys are truncated and given a hash suffix to bound the block index and shard table sizes.
_MAX_KEY_LENGTH = 200
_VALUES_PER_BATCH = 10_000
_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


def url_key(url: Column | str) -> Column:
    """Build a SURT-style sort key that groups URLs by site: ``com,example,blog)/post?page=2``.

    The scheme and fragment are dropped, and spaces and control characters become ``%20``. Input
    without ``://`` is treated as a path, and null as an empty string.
    """
    reversed_host = array_join(reverse(split(url_host(url), r"\.")), ",")
    path_and_query = regexp_replace(
        coalesce(url, lit("")), r"(?s)\A.*?://[^/?#]*|#.*", ""
    )
    key = regexp_replace(
        concat(reversed_host, lit(")"), path_and_query), r"[\x00-\x20]", "%20"
    )
    truncated_key = concat(substring(key, 1, _MAX_KEY_LENGTH), sha2(key, 256))
    return when(F.length(key) <= _MAX_KEY_LENGTH, key).otherwise(truncated_key)


def site_prefixes(host: Column | str) -> Column:
    """Return key prefixes for a host and its subdomains: ``com,example)`` and ``com,example,``."""
    host_prefix = url_key(concat(lit("://"), host))
    return array(host_prefix, regexp_replace(host_prefix, r"\)\z", ","))


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(b[0].to_pylist(), b[1].to_pylist()) for b in batches)


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder_uri: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    entries = _pairs(batches)
    if not (block := list(islice(entries, block_lines))):
        return
    block_index = []
    with GzipMemberWriter(folder_uri, ".cdx.gz") as writer:
        while block:
            content = "".join(f"{key} {value}\n" for key, value in block)
            block_index.append((block[0][0], *writer.append(content.encode())))
            last_key, block = block[-1][0], list(islice(entries, block_lines))
        offset, length = writer.append(json.dumps(block_index).encode())
    key_range = {"first_key": [block_index[0][0]], "last_key": [last_key]}
    yield pa.record_batch(
        {**key_range, "file": [writer.name], "offset": [offset], "length": [length]}
    )


def write_index(entries: DataFrame, folder: Folder, block_lines: int = 1000) -> None:
    """Write an index of ``key`` (from :func:`url_key`) and single-line ``value`` to a new folder.

    Writes at most one shard per shuffle partition. A key with many values can span several shards.
    """
    num_shards = get_shuffle_partitions(entries.sparkSession)
    partitioned_df = entries.select("key", "value").repartitionByRange(
        num_shards, "key", "value"
    )
    write_fn = partial(
        _write_shard, folder_uri=(folder / "blocks").uri(), block_lines=block_lines
    )
    shards_df = partitioned_df.sortWithinPartitions("key", "value").mapInArrow(
        write_fn, _SHARD_SCHEMA
    )
    (folder / "shards").publish(shards_df)


def _find_upper_bound(
    entries: Sequence, wanted: str, key: Callable, as_prefix: bool
) -> int:
    """Return the exclusive end index of sorted entries matching ``wanted`` exactly or by prefix."""
    key_slice = slice(len(wanted) if as_prefix else None)
    return bisect_right(entries, wanted, key=lambda entry: key(entry)[key_slice])


def _search_shard(
    reader: GzipMemberReader, shard: dict, keys: Iterable[str], as_prefix: bool = False
) -> Iterator[str]:
    """Yield the values for keys given in ascending order. Reads only candidate blocks, each once."""
    block_index = json.loads(
        reader.read(shard["file"], shard["offset"], shard["length"])
    )
    get_key = itemgetter(0)
    upper_bound = partial(_find_upper_bound, key=get_key, as_prefix=as_prefix)

    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> list[list[str]]:
        content = reader.read(shard["file"], *block_index[block_id][1:]).decode()
        return [line.split(" ", 1) for line in content.split("\n")[:-1]]

    for key in keys:
        # Start one block early: the key's first entries may be at the end of the previous block.
        start = max(0, bisect_left(block_index, key, key=get_key) - 1)
        for entries in map(read_block, range(start, upper_bound(block_index, key))):
            matches = entries[
                bisect_left(entries, key, key=get_key) : upper_bound(entries, key)
            ]
            yield from (value for _, value in matches)


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    shards: Broadcast,
    as_prefix: bool,
) -> Iterator[pa.RecordBatch]:
    with closing(GzipMemberReader(folder_uri)) as reader:
        for shard_id, requests in groupby(_pairs(batches), itemgetter(0)):
            keys = map(itemgetter(1), requests)
            values = _search_shard(reader, shards.value[shard_id], keys, as_prefix)
            while batch_values := list(islice(values, _VALUES_PER_BATCH)):
                yield pa.record_batch({"value": batch_values})


def lookup_keys(
    keys_df: DataFrame, folder: Folder, as_prefix: bool = False
) -> DataFrame:
    """Return the ``value`` of each index entry whose ``key`` is in ``keys_df``, once per entry.

    With ``as_prefix``, an entry is returned once for each distinct prefix that matches its key.
    """
    shard_ranges = (folder / "shards").read().toArrow()
    sorted_shards = sorted(
        shard_ranges.to_pylist(), key=itemgetter("first_key", "last_key")
    )
    shards = keys_df.sparkSession.sparkContext.broadcast(sorted_shards)

    @arrow_udf("array<int>")
    def find_shard_ids(wanted: pa.Array) -> pa.Array:
        lower_bound = partial(bisect_left, shards.value, key=itemgetter("last_key"))
        upper_bound = partial(
            _find_upper_bound,
            shards.value,
            key=itemgetter("first_key"),
            as_prefix=as_prefix,
        )
        shard_ids = [
            list(range(lower_bound(key), upper_bound(key)))
            for key in wanted.to_pylist()
        ]
        return pa.array(shard_ids, pa.list_(pa.int32()))

    shard_keys_df = (
        keys_df.select("key")
        .distinct()
        .select(explode(find_shard_ids("key")).alias("shard"), "key")
    )
    partitioned_df = shard_keys_df.repartitionById(max(1, len(sorted_shards)), "shard")
    blocks_uri = (folder / "blocks").uri()
    search_fn = partial(
        _search_shards, folder_uri=blocks_uri, shards=shards, as_prefix=as_prefix
    )
    return partitioned_df.sortWithinPartitions("shard", "key").mapInArrow(
        search_fn, "value string"
    )
