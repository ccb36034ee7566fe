"""Exact deduplication as a stateful stream.

Documents stream into a table of keyed state in Spark's disk-backed state
store. The state never expires and holds, per digest of the normalised text, the
id of the row that stays, the file that row came from and the number of rows seen.
Restarting with the same checkpoint goes on where the last run ended, so each
new load of files is deduplicated against all earlier ones.

Equal digests are only hits. The full bytes of all rows in a hit group are
compared before any row is dropped; rows that turn out to differ form groups of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.store import new_folder, saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STORE = "spark.sql.streaming.stateStore"
#: State on disk. Files are not sized ahead of their content, as a cluster holds one store per shuffle partition.
STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalised(text: Column) -> Column:
    """The text with only A-Z lower-cased; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def sha256_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def fold_into_state(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest=sha256_digest,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path` that `folder` has not seen yet into its state.

    `folder` keeps the stream's checkpoint and, per batch, the changed groups.
    Returns the state: (digest, keep_id, keep_file, n), one row per digest ever seen.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take a single file only where a pattern finds it
    rows = reader.parquet(pattern).select(
        digest(normalised(F.col(text_column))).alias("digest"),
        F.struct(F.col(id_column).alias("keep_id"), F.col("_metadata.file_path").alias("keep_file")).alias("keep"),
    )
    groups = rows.groupBy("digest").agg(F.max("keep").alias("keep"), F.count("*").alias("n"))
    flat = groups.select("digest", "keep.keep_id", "keep.keep_file", "n")

    with _settings(spark, STATE_SETTINGS):
        query = (
            flat.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}"))
            .start()
        )
        query.awaitTermination()
    changed = T.StructType([*flat.schema.fields, T.StructField("batch", T.LongType())])
    changes = spark.read.schema(changed).parquet(f"{folder}/groups")
    newest = changes.groupBy("digest").agg(F.max(F.struct("batch", "keep_id", "keep_file", "n")).alias("last"))
    return newest.select("digest", "last.keep_id", "last.keep_file", "last.n")


def copies(
    documents: DataFrame,
    state: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest=sha256_digest,
) -> DataFrame:
    """Which row stays for every document, after comparing the full texts of hits.

    Returns (id, keep_id, group_size, digest), one row per document; `state` must
    hold all of them. Of equal texts the largest id stays. Texts are equal when
    their normalised bytes are; null texts equal empty ones.
    """
    text = normalised(F.col(text_column))
    docs = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    slim = docs.select("id", digest(F.col("text")).alias("digest"))
    found = saved(slim.join(state.select("digest", "keep_id", "n"), "digest"), "groups")

    hits = docs.join(found.where("n > 1").select("id", "keep_id"), "id")
    differing = saved(
        hits.groupBy("keep_id").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("keep_id"),
        "differing",
    )
    columns = ["id", "keep_id", F.col("n").alias("group_size"), "digest"]
    if differing.isEmpty():
        return found.select(*columns)
    regrouped = hits.join(differing, "keep_id").select("id", "text")
    exact = regrouped.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    own = regrouped.join(exact, "text").select("id", "keep_id", "n")
    kept = found.join(differing, "keep_id", "left_anti")
    return kept.select(*columns).union(own.join(found.select("id", "digest"), "id").select(*columns))


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of every text, the one with the largest id, in its own columns. Streams the documents' digests.

    Ids may repeat: rows are told apart by a number of their own, written with them once.
    """
    spark, text = documents.sparkSession, normalised(F.col(text_column))
    row = F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("number"))
    numbered = saved(documents.withColumn("_row", row), "numbered")
    path = new_folder(spark, "digests")
    slim = numbered.select("_row", sha256_digest(text).alias("digest"))
    slim.write.parquet(path)
    state = fold_into_state(spark, path, slim.schema, new_folder(spark, "dedup"), "_row", "digest", digest=lambda digest: digest)
    dropped = copies(numbered, state, "_row", text_column).where("id <> keep_id").select(F.col("id").alias("_row"))
    return numbered.join(dropped, "_row", "left_anti").select(documents.columns)
