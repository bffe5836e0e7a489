"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gaugeline.llm.batches import as_list, map_texts, lengths_to_offsets
from gaugeline.llm.word_encoding import TOKEN_ID, UncasedWordEncoder, WordEncoder

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and the end-of-document token id.

    The file is read on the driver, so executors do not need a copy. Set ``drops_white_space`` only
    if the tokenizer splits on whitespace and discards it. Each distinct word is then encoded only once.
    Also set ``uncased_word_bpe`` if the tokenizer meets the requirements of ``UncasedWordEncoder``.
    """

    path: str
    end_id: int
    drops_white_space: bool = False
    uncased_word_bpe: bool = False

    @classmethod
    def word_bpe(cls, directory: str | None = None) -> Vocabulary:
        """Return the uncased 49k word BPE vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(
            directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
        )
        return cls(path, end_id=1, drops_white_space=True, uncased_word_bpe=True)

    def encoder(self, spark: SparkSession) -> Encoder:
        """Return an executor-side function mapping texts to flat token ids and per-text counts, including end ids."""
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text(encoding="utf-8")}
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # Workers reuse the broadcast value across tasks, so cache the tokenizer and its encoded words there.
            worker_cache = broadcast_state.value
            if "encode" not in worker_cache:
                worker_cache["encode"] = self._load(worker_cache["definition"])
            token_ids, offsets = worker_cache["encode"](texts)
            return np.insert(token_ids, offsets[1:], self.end_id), np.diff(offsets) + 1

        return encode

    def _load(self, definition: str) -> Encoder:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.drops_white_space:
            return partial(_encode_full_texts, tokenizer)
        return (UncasedWordEncoder if self.uncased_word_bpe else WordEncoder)(
            tokenizer
        ).encode


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column. The count includes the end id, so a null or empty text has one token."""
    encode = vocabulary.encoder(docs.sparkSession)
    return docs.withColumn(
        "n_tokens", map_texts(lambda texts: pa.array(encode(texts)[1]), text, "bigint")
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    token_ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID)
        for text in as_list(texts)
    ]
    return np.concatenate([np.empty(0, TOKEN_ID), *token_ids]), lengths_to_offsets(
        [len(ids) for ids in token_ids]
    )
