"""Small helpers shared by the corpus operators: written intermediate tables, names, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faultlens.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read again.

    The copy cuts the lineage, keeps values such as generated row numbers fixed, and survives the
    loss of any executor.
    """
    path = job_dir(df.sparkSession, f"corpus/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def parts(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive pieces of a text column, each of about ``size`` bytes or a single longer text."""
    at, held, lengths = 0, 0, pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield texts.slice(at, i - at)
            at, held = i, 0
        held += n
    yield texts.slice(at)
