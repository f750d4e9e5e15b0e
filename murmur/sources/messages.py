"""The tracking message log, as a batch or as a stream.

In production the log is a set of Kafka topics; the envelope (key, value, topic,
partition, offset, timestamp, timestampType) is the Kafka source's own. Files
holding the same envelope (parquet or JSON lines) stand in for it in tests and
for replays. Subscriptions list topics explicitly.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import MESSAGE_SCHEMA, TRACKING_TOPICS


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    stream: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    topics: Sequence[str] = TRACKING_TOPICS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read message envelopes.

    ``fmt='kafka'`` subscribes to ``topics`` (options carry the brokers and the
    starting offsets); ``path`` is then unused. File formats read ``path``, which
    may be one file or a folder of files; a stream watches the folder, or a single
    file through a glob filter on its folder. A Kafka stream without a checkpoint
    starts with the earliest messages unless ``options`` say otherwise.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", ",".join(topics))
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("a path is needed for file sources")
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).options(**opts).format(fmt).load(path)
    if _is_single_file(spark, path):
        folder, name = os.path.split(path)
        opts.setdefault("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**opts).format(fmt).load(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system; names tell nothing, as Spark writes folders called ``x.parquet``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isFile()


def write_messages(
    messages: DataFrame,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Publish encoded messages (topic, value[, partition, offset]) as one batch.

    ``fmt='kafka'`` sends each row to its own ``topic`` (options carry the
    brokers); file formats write the envelope columns to ``path``, the same
    layout ``read_messages`` reads back.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        messages.select("topic", "value").write.format("kafka").options(**opts).save()
        return
    if path is None:
        raise ValueError("a path is needed for file sinks")
    messages.write.mode(mode).options(**opts).format(fmt).save(path)


def write_in_arrival_order(messages: DataFrame, path: str, parts: int) -> int:
    """Write a log as up to ``parts`` files that a file stream reads in order of arrival; returns their number.

    File streams take the oldest file first, so the files, which hold one range of arrival times
    each, get rising modification times.
    """
    messages.repartitionByRange(parts, "timestamp", "partition", "offset").write.parquet(path)
    jvm = messages.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(messages.sparkSession.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")]
    newest = files.getFileStatus(folder).getModificationTime()
    for place, file in enumerate(sorted(found, key=lambda p: p.getName())):
        files.setTimes(file, newest - 1000 * (len(found) - place), -1)
    return len(found)
