"""Basic file operations for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        fs = self._path_class(self.path).getFileSystem(self._conf)
        self.is_mounted = fs.getUri().getScheme() == "file"
        # Skip checksum sidecar files so that file renames on a mounted disk are atomic.
        self._fs = fs.getRawFileSystem() if self.is_mounted else fs

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._path_class(self / name)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names visible to Spark, or ``[]`` if the folder is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def copy_from(self, source: str, offset: int, name: str) -> None:
        """Copy ``source`` to a new file, starting at byte ``offset``."""
        with (
            closing(self._fs.open(self._at(source))) as input_stream,
            closing(self._fs.create(self._at(name), False)) as output_stream,
        ):
            input_stream.seek(offset)
            input_stream.transferTo(output_stream)

    def move(self, name: str, target: str) -> None:
        """Move a file or folder to a full path on the same file system, failing if it exists."""
        destination = self._path_class(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"cannot move {self / name} to {target}")

    def swap_in(self, name: str, target_name: str) -> None:
        """Atomically replace ``target_name`` with the file ``name``."""
        source = self._at(name)
        target = self._at(target_name)
        if self._fs.isDirectory(target):
            raise IsADirectoryError(self / target_name)
        if self._fs.rename(source, target):
            return
        # On HDFS, overwriting an existing file on rename requires the FileContext API.
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(source, target, options)

    def concatenate(self, parts: list[str], name: str) -> None:
        """Concatenate files from one folder into a new file in the same folder.

        HDFS relinks the blocks without copying data; other file systems use a streaming copy.
        """
        target = self._at(name)
        sources = [self._at(part) for part in parts]
        if self._fs.hasPathCapability(target, "fs.capability.paths.concat"):
            source_array = self._gateway.new_array(self._path_class, len(sources))
            source_array[:] = sources
            self._fs.create(target, False).close()
            self._fs.concat(target, source_array)
            return
        with closing(self._fs.create(target, False)) as output_stream:
            for source in sources:
                with closing(self._fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)

    def new_subfolder(self, label: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder prefixed with ``label``."""
        return OwnFolder(self, label)


class OwnFolder:
    """A uniquely named folder owned by the current run. The library never deletes anything else."""

    def __init__(self, parent: Folder, label: str):
        self._parent = parent
        self.name = f"{label}-{uuid4().hex}"
        self.path = parent / self.name

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._parent._fs.delete(self._parent._at(self.name), True)
