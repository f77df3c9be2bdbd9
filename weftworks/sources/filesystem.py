"""File operations the DataFrame API does not provide, for any file system Spark supports."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file of a scan, without collecting the list to Python."""
    spark = scan.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    urls = array_seq.unsafeWrapArray(scan._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(urls, encoder).toDF(), spark
    ).toDF("url")


class HadoopPath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete a directory. Use only on one the caller created in this run."""
        self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        self._require_absent()
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        self._require_absent()
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self._path.toString()}")

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
