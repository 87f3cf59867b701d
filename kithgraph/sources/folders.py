"""Hadoop file system utilities and scratch space management in the shared folder."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager

from pyspark.sql import SparkSession

from kithgraph.settings import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
JOB_FOLDER_SETTING = "spark.kithgraph.jobFolder"
SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    It must be configured on a cluster. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kithgraph-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folders(spark: SparkSession, label: str) -> Iterator[Iterator[str]]:
    """Yield an iterator of paths in a new scratch folder that is deleted when the block exits."""
    path = create_scratch_folder(spark, label)
    try:
        yield (f"{path}/{index}" for index in itertools.count())
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def job_folder(spark: SparkSession, name: str) -> str:
    """Return a job's output path under the configured job folder, or a new scratch folder."""
    base_folder = spark.conf.get(JOB_FOLDER_SETTING, None)
    return (
        create_scratch_folder(spark, name)
        if base_folder is None
        else f"{base_folder}/{name}"
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    fs, marker = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names from one listing of ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch all paths as one "{path,path}" string to avoid a JVM call per entry.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    parent = paths[0].getParent().toString() if len(paths) else folder
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, decompressing it based on its extension."""
    fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    with ExitStack() as stack:
        stream = stack.enter_context(closing(fs.open(hadoop_path)))
        if codec := codec_factory.getCodec(hadoop_path):
            stream = stack.enter_context(closing(codec.createInputStream(stream)))
        return bytes(stream.readNBytes(num_bytes))


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate ``sources`` into the file ``target`` by streaming their bytes in order."""
    target_fs, target_path = _get_fs_and_path(spark, target)
    with closing(target_fs.create(target_path)) as output_stream:
        for source in sources:
            source_fs, source_path = _get_fs_and_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def require_no_path_overlap(
    spark: SparkSession, output: str, *protected_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting ``output`` would delete any of ``protected_paths``."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    for path in protected_paths:
        if qualify_path(path).startswith(qualify_path(output)):
            raise ValueError(f"the output folder {output} must not hold {path}")
