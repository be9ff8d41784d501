"""Count tokens without a shuffle and without returning token ids to Spark."""

import pyarrow as pa
from pyspark.sql import Column

from cupel.llm.batches import BATCH_BYTES, map_texts
from cupel.llm.tokenizer import Tokenizer


def count_tokens(
    text: Column | str, tokenizer: Tokenizer, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the number of tokens that the underlying tokenizer library produces for the full text.

    An Arrow UDF processes batches of about ``batch_bytes``: it splits the texts at safe boundaries, encodes the
    distinct pieces in evenly sized calls, and returns only the counts. Very long texts thus need no special handling.
    Null and empty texts return 0. Rows are counted independently, so duplicates and other columns have no effect.
    """
    encoder = tokenizer.encoder()
    return map_texts(
        lambda texts: pa.array(encoder.counts(texts)),
        "bigint",
        text,
        batch_bytes=batch_bytes,
    )
