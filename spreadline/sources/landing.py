"""Copy published files to shared storage, one Spark task per file."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def land_files(spark: SparkSession, files: Mapping[str, str], open_url: Callable[[str], BinaryIO] = urlopen) -> None:
    """Copy each file, given as target path → URL, byte by byte.

    A copy gets its target's name only when it is whole. So a target that exists
    is complete, also after a lost executor or a stopped run.
    """
    if not files:
        return

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for target, url in zip(batch["target"], batch["url"]):
                store, path = FileSystem.from_uri(quote(target, safe="/:@") if ":" in target.partition("/")[0] else target)
                folder = path.rpartition("/")[0]
                part = f"{folder}/_{uuid.uuid4().hex}"
                store.create_dir(folder, recursive=True)
                with open_url(url) as source, store.open_output_stream(part) as out:
                    shutil.copyfileobj(source, out)
                store.move(part, path)
            yield batch

    listed = spark.createDataFrame(list(files.items()), "target string, url string").repartition(len(files))
    listed.mapInPandas(copy, listed.schema).count()
