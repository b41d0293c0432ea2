"""Exact token counts without token ids: pieces are counted once per distinct pre-token and joined back."""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from hazegrid.domain import SEED
from hazegrid.llm.sharing import share
from hazegrid.llm.texts import Texts, annotate
from hazegrid.llm.tokenizer import read_tokenizer
from hazegrid.storage.scratch import materialize

_MAX_COMMON_LENGTH = 64
_COUNTS_SCHEMA = (
    "n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: int>>"
)


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return Path(directory, filename)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    n_common: int = 200_000,
    n_probed_documents: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its text.

    No tokens are added and no text is truncated. A special token's string counts as one token for a ``.json`` file
    and as ordinary text for a ``.model`` file, matching their respective libraries. Null and empty texts count as 0,
    and rows with a null or duplicate id are counted separately. Other columns are ignored, and empty input produces
    an empty result.

    To avoid join skew, the ``n_common`` pre-tokens with the highest document frequency are broadcast with their piece
    counts, and the rest are shuffled. These hot keys come from a sample of about ``n_probed_documents`` documents,
    which affects each pre-token's join strategy but never the counts. The tokenizer file is read once, on the driver.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = share(docs.sparkSession, read_tokenizer(tokenizer_file))

    def with_piece_counts(pre_tokens_df: DataFrame) -> DataFrame:
        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = map(
                    tokenizer.value.count_pieces, batch["pre_token"].to_pylist()
                )
                yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

        return pre_tokens_df.select("pre_token").mapInArrow(
            count_pieces, "pre_token string, n_pieces long"
        )

    sample_df = docs.select("text").sample(
        min(n_probed_documents / max(docs.count(), 1), 1.0), SEED
    )
    common_df = _most_common_pre_tokens(
        sample_df, lambda text: tokenizer.value.split(text), n_common
    )
    common_table = with_piece_counts(
        common_df.repartition(sc.defaultParallelism)
    ).toArrow()
    common_broadcast = sc.broadcast(dict(zip(*common_table.to_pydict().values())))

    def compute_partial_counts(texts: Texts) -> list:
        piece_counts = common_broadcast.value
        common_counts = []
        rare_by_doc = []
        for text in texts.to_arrow().to_pylist():
            n_tokens, rare = 0, []
            for pre_token, frequency in Counter(tokenizer.value.split(text)).items():
                if n_pieces := piece_counts.get(pre_token):
                    n_tokens += frequency * n_pieces
                else:
                    rare.append((pre_token, frequency))
            common_counts.append(n_tokens)
            rare_by_doc.append(rare)
        return [np.diff(texts.bounds), common_counts, rare_by_doc]

    # Materialize the generated row ids so that they stay stable if a task is recomputed.
    partial_df = materialize(
        annotate(docs, compute_partial_counts, _COUNTS_SCHEMA).withColumn(
            "row_number", monotonically_increasing_id()
        )
    )
    rare_df = partial_df.select("row_number", inline("rare"))
    piece_counts_df = materialize(
        with_piece_counts(rare_df.select("pre_token").distinct())
    )
    n_rare = F.sum(col("frequency") * col("n_pieces")).alias("n_rare")
    rare_counts_df = (
        rare_df.join(piece_counts_df, "pre_token").groupBy("row_number").agg(n_rare)
    )
    n_tokens = col("n_common") + coalesce("n_rare", lit(0))
    return partial_df.join(rare_counts_df, "row_number", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_common_pre_tokens(
    docs: DataFrame, pre_tokenize: Callable[[str], list[str]], n: int
) -> DataFrame:
    """Return the top ``n`` pre-tokens by document frequency, excluding those longer than ``_MAX_COMMON_LENGTH``."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(set(pre_tokenize(text.as_py())))
            pre_tokens = pa.array(list(counts), pa.string())
            n_documents = pa.array(list(counts.values()), pa.int64())
            yield pa.record_batch({"pre_token": pre_tokens, "n": n_documents})

    texts_df = docs.select(make_valid_utf8("text").alias("text")).dropna()
    counts_df = texts_df.mapInArrow(count_docs, "pre_token string, n long").filter(
        length("pre_token") <= _MAX_COMMON_LENGTH
    )
    return (
        counts_df.groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "pre_token")
        .limit(n)
    )
