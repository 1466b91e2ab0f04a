"""Redaction of detected spans in text columns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablelens.llm.batches import map_rows
from tablelens.llm.corpus import fresh_name


def redact(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Replace each span with a placeholder for its type, such as ``<EMAIL>``. Overlapping spans merge into the first.

    Spans are structs with ``kind``, ``start`` and ``end``. Null texts and texts without spans are unchanged.
    """
    masked_col = fresh_name("masked")
    masked_df = map_rows(
        docs,
        [text_col, spans_col],
        _mask_spans,
        f"{masked_col} STRING",
        keep_inputs=True,
    )
    return masked_df.withColumn(text_col, col(masked_col)).drop(masked_col)


def _mask_spans(text: str | None, spans: np.ndarray | None) -> tuple[str | None]:
    if text is None or spans is None:
        return (text,)
    segments, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            segments += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return ("".join(segments) + text[position:],)
