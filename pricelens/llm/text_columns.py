"""New columns that Python computes from a text column, a whole batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricelens.llm.memory import releasing


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    while name in docs.columns:
        name += "_"
    return name


def add_text_column(docs: DataFrame, text: str, name: str, kind: str,
                    prepare: Callable[[], Callable[[pa.Array], object]],
                    keep: list[str] | None = None) -> DataFrame:
    """Add column ``name`` of type ``kind``: what a function makes of the texts.

    ``prepare`` builds the function once per partition. The result has the columns
    in ``keep`` (all, if not given) and the new one, which replaces a namesake.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    sent = keep if text in keep else [*keep, text]
    rows = docs.select(*[docs[f"`{c}`"].cast("string").alias(c) if c == text else docs[f"`{c}`"] for c in sent])
    new = StructType.fromDDL(f"`{name}` {kind}").fields[0]
    arrow_type, at = to_arrow_type(new.dataType), sent.index(text)

    @releasing
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(function(batch.column(at)), arrow_type)], [*keep, name])

    return rows.mapInArrow(add, StructType([*rows.schema.fields[:len(keep)], new]))
