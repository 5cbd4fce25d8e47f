"""Arrow rebatching helpers that keep a task's working memory independent of its input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crestline.llm.arrays import slice_by_cost, run_offsets

_TEXT_BATCH_BYTES = 2 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice an array of non-null texts into chunks of about 2 MB. Longer texts are not split."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the size of the ``text`` column in each."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            yield batch[chunk]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF in bounded chunks, producing one value per non-null text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the numeric ``group_keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(
            run_offsets(*(batch[name].to_numpy() for name in group_keys))[-2]
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
