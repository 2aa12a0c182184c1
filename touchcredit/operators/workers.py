"""Making the library importable where pandas functions run.

``applyInPandas`` and ``mapInPandas`` unpickle their functions in Python workers,
which must be able to import this package. On a cluster the package is deployed
with the job (``--py-files`` or an installed wheel). A local session started from
another folder may lack it, so there the package is zipped once per
SparkContext and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="touchcredit-pyfiles-"), "touchcredit.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
