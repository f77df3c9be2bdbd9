"""Java UDFs for loops that are too fine-grained to vectorize with NumPy.

The UDFs ship as source and are compiled on first use by Janino, which is bundled with Spark, so no
build step or JDK is needed. Janino does not support lambdas and ignores generic type arguments.
"""

from collections.abc import Callable
from functools import cache, partial
from importlib.resources import files
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Lock
from weakref import WeakKeyDictionary
from zipfile import ZipFile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_registered_udfs: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_registration_lock = Lock()


def get_java_udf(
    spark: SparkSession, class_name: str, return_type: str
) -> Callable[..., Column]:
    """Return the UDF ``package.Name``, compiled from ``Name.java`` in that Python package."""
    udf_name = class_name.replace(".", "_")
    with _registration_lock:
        if udf_name not in _registered_udfs.setdefault(spark, set()):
            _register_udf(spark, udf_name, class_name, return_type)
            _registered_udfs[spark].add(udf_name)
    return partial(F.call_function, udf_name)


def _register_udf(
    spark: SparkSession, udf_name: str, class_name: str, return_type: str
) -> None:
    package, _, simple_name = class_name.rpartition(".")
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        files(package).joinpath(f"{simple_name}.java").read_text(encoding="utf-8")
    )

    jar_path = Path(_get_jar_dir().name, f"{udf_name}.jar")
    if not jar_path.exists():
        with ZipFile(jar_path, "w") as jar:
            for compiled_name, bytecode in compiler.getBytecodes().items():
                jar.writestr(f"{compiled_name.replace('.', '/')}.class", bytecode)
    spark.sql(f'ADD JAR "{jar_path.as_uri()}"')

    # Register directly: ``registerJavaFunction`` needs the type arguments that Janino omits.
    java_udf = compiler.getClassLoader().loadClass(class_name).newInstance()
    java_return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
        return_type
    )
    spark._jsparkSession.udf().register(udf_name, java_udf, java_return_type)


@cache
def _get_jar_dir() -> TemporaryDirectory:
    """Return the JAR directory, kept until exit so late-starting executors can fetch the JARs."""
    return TemporaryDirectory(prefix="weftworks-jars-")
