"""Path and marker file utilities for any file system Spark is configured to use (HDFS, S3, local)."""

import re

from pyspark.sql import SparkSession

_UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_OUTPUT_NAME_PATTERN = (
    rf"part-\d{{5,}}-{_UUID_PATTERN}(_\d+)?[.-]c\d{{3,}}(\.\w+)+|_SUCCESS"
)
# Names generated by Spark: part files, success markers and their checksums; staging and partition directories.
_OUTPUT_FILE_RE = re.compile(rf"{_OUTPUT_NAME_PATTERN}|\.({_OUTPUT_NAME_PATTERN})\.crc")
_STAGING_DIR_RE = re.compile(rf"_temporary|\.spark-staging-{_UUID_PATTERN}")
_PARTITION_DIR_RE = re.compile(r"\w+=.*")


def join(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, to prevent data loss from a mistyped path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    pending_dirs = [hadoop_path]
    while pending_dirs:
        entries = fs.listStatusIterator(pending_dirs.pop())
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            is_dir = entry.isDirectory()
            if is_dir and _PARTITION_DIR_RE.fullmatch(name):
                pending_dirs.append(entry.getPath())
            elif not (_STAGING_DIR_RE if is_dir else _OUTPUT_FILE_RE).fullmatch(name):
                raise FileExistsError(
                    f"will not replace {path}: {name} is not part of an earlier output"
                )
