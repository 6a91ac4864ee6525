"""Match URLs against allowlists and blocklists that need not fit in memory.

Spark compiles the rules into shard files, each sorted by the 64-bit xxHash of its entries. Every
executor fetches the files once, and its workers memory-map them and look up entries by binary
search. A match also requires the stored text to equal the lookup text, so a hash collision never
changes a verdict. The pages DataFrame is not shuffled.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from straphanger.llm.digest_index import ascii_lower
from straphanger.llm.frames import to_valid_utf8, with_struct_fields
from straphanger.llm.workers import make_blockwise_udf, ship_package
from straphanger.scratch import scratch_space
from straphanger.storage import Storage

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's ``xxhash64``, which computes the stored keys.
_SEED = 42
_BYTES_PER_ENTRY = 32
_MANIFEST = "manifest.json"


def find_entries(
    entries: pa.RecordBatch, keys: np.ndarray, names: pa.Array
) -> np.ndarray:
    """Return each name's row index in ``entries`` (sorted by ``key``), or -1 if not found."""
    stored_keys = entries["key"].to_numpy()
    row_indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    pos = np.searchsorted(stored_keys, keys)
    while len(pending):
        same_key = (pos < len(stored_keys)) & (
            stored_keys.take(pos, mode="clip") == keys[pending]
        )
        pending, pos = pending[same_key], pos[same_key]
        same_name = np.asarray(
            pc.equal(entries["name"].take(pos), names.take(pending)), bool
        )
        row_indices[pending[same_name]] = pos[same_name]
        pending = pending[~same_name]
        pos = pos[~same_name] + 1
    return row_indices


def _entries(rules: DataFrame) -> DataFrame:
    """Build index entries with a ``verdict`` per rule and the rules' ``path_lengths`` per host."""
    path = F.coalesce(to_valid_utf8("path"), F.lit(""))
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit("not a verdict: "), F.col("verdict"))
    )
    rules = rules.filter(
        F.col("verdict").isNotNull() & (to_valid_utf8("host") != "")
    ).select(
        ascii_lower(to_valid_utf8("host")).alias("host"),
        F.regexp_replace(path, "^(?=[^/])", "/").alias("path"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
    )
    rule_entries = rules.select(F.concat("host", "path").alias("name"), "verdict")
    host_entries = rules.select(
        F.col("host").alias("name"), F.length("path").alias("path_length")
    )
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("key", F.xxhash64("name"))
    )


def _serialise_shard(entries: pa.Table) -> pa.Table:
    """Sort a shard's entries by key and serialise them as an Arrow stream for zero-copy reads."""
    sink = pa.BufferOutputStream()
    sorted_entries = entries.drop_columns("shard").sort_by("key").combine_chunks()
    with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
        writer.write_table(sorted_entries)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


@dataclass(frozen=True)
class UrlRules:
    """Compiled URL rules. ``files`` lists each shard's file in ``folder``, or None if it is empty.

    Executors added later also fetch the files, so do not delete them until the session ends.
    """

    folder: str
    files: list[str | None]
    longest_name: int

    @classmethod
    def compile(
        cls,
        rules: DataFrame,
        folder: str,
        shard_bytes: int = 32 << 20,
        max_bytes: int = 16 << 30,
    ) -> "UrlRules":
        """Compile rows of ``host``, ``path`` and ``verdict`` into shard files in ``folder``.

        Null paths are treated as empty, and non-empty paths get a leading slash if missing. Rows
        without a host or verdict are ignored. If a rule has both verdicts, block takes precedence.
        Raises ValueError if the estimated disk usage per executor exceeds ``max_bytes``.
        """
        spark = rules.sparkSession
        storage = Storage(spark)
        folder = storage.qualified(folder)
        ship_package(spark)
        with scratch_space(spark) as scratch, storage.temporary_folder(
            folder
        ) as staging_dir:
            entries = scratch.save(_entries(rules))
            sizes = F.octet_length("name") + _BYTES_PER_ENTRY
            size, max_length = (
                entries.agg(F.sum(sizes), F.max(F.length("name"))).fillna(0).first()
            )
            if size > max_bytes:
                raise ValueError(
                    f"the rules take {size} bytes, and max_bytes is {max_bytes}"
                )
            num_shards = max(math.ceil(size / shard_bytes), 1)
            (
                entries.withColumn("shard", F.pmod("key", F.lit(num_shards)))
                .groupBy("shard")
                .applyInArrow(_serialise_shard, "shard long, content binary")
                .withColumn("content", F.col("content").cast("string"))
                .write.partitionBy("shard")
                .text(f"{staging_dir}/shards", compression="none")
            )
            files = [None] * num_shards
            for shard in range(num_shards):
                if part_file := storage.any_part_in(
                    f"{staging_dir}/shards/shard={shard}"
                ):
                    files[shard] = f"rules-{uuid.uuid4().hex}.arrows"
                    storage.move(part_file, f"{folder}/{files[shard]}")
        compiled = cls(folder, files, max_length)
        storage.write_text(f"{folder}/{_MANIFEST}", json.dumps(asdict(compiled)))
        return compiled

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UrlRules":
        """Load the most recently compiled rules from ``folder``."""
        storage = Storage(spark)
        manifest = storage.read_text(f"{folder}/{_MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"there are no compiled rules in {folder}")
        return cls(**json.loads(manifest) | {"folder": storage.qualified(folder)})

    def _probe(self, names: Sequence[str], column: str) -> dict:
        """Map each name to its value in ``column``, omitting names that have no entry."""
        keys = np.fromiter(
            (xxh64_intdigest(n.encode(), _SEED) for n in names), np.uint64
        )
        keys = keys.view(np.int64)
        name_array = pa.array(names, pa.string())
        results = {}
        shard_ids = keys % len(self.files)
        for shard in filter(self.files.__getitem__, np.unique(shard_ids)):
            with pa.memory_map(SparkFiles.get(self.files[shard])) as mapped_file:
                entries = pa.ipc.open_stream(mapped_file).read_next_batch()
                key_indices = np.flatnonzero(shard_ids == shard)
                row_indices = find_entries(
                    entries, keys[key_indices], name_array.take(key_indices)
                )
                matches = entries.take(row_indices[row_indices >= 0])
                results.update(
                    zip(matches["name"].to_pylist(), matches[column].to_pylist())
                )
        return results

    def _domains(self, host: str) -> Iterator[str]:
        """Yield the host, then each parent domain that is short enough to match a rule."""
        yield host
        dot_index = host.find(".", max(len(host) - self.longest_name - 1, 0))
        while dot_index >= 0:
            yield host[dot_index + 1 :]
            dot_index = host.find(".", dot_index + 1)

    def longest_fits(self, host_paths: pa.Array) -> pa.Array:
        """Return the longest matching ``rule`` and its ``verdict`` for each host + path string."""
        parts = [host_path.partition("/") for host_path in host_paths.to_pylist()]
        domains = {
            host: list(self._domains(host)) for host in {part[0] for part in parts}
        }
        lengths = self._probe(list(set().union(*domains.values())), "path_lengths")
        candidates = [
            [
                name + (slash + path)[:n]
                for name in domains[host]
                for n in lengths.get(name, ())
            ]
            for host, slash, path in parts
        ]
        verdicts = self._probe(list(set().union(*candidates)), "verdict")
        rules = [
            max(filter(verdicts.get, names), key=len, default=None)
            for names in candidates
        ]
        matches = [(rule, verdicts.get(rule)) for rule in rules]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or
    fragment. Both are empty if the URL is null or has no ``://``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence,
    with ties broken by the longer host. If no rule matches, the verdict is ``default``.
    """
    spark = pages.sparkSession
    for filename in filter(None, rules.files):
        spark.sparkContext.addFile(f"{rules.folder}/{filename}")
    url = to_valid_utf8(url_column)
    parsed = pages.withColumns(
        {
            "host": ascii_lower(_extract_url_part(url, 1)),
            "path": _extract_url_part(url, 2),
        }
    )
    match_udf = make_blockwise_udf(
        spark, rules.longest_fits, "rule string, verdict string"
    )
    matched = with_struct_fields(parsed, match_udf(F.concat("host", "path")))
    return matched.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
