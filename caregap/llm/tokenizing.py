"""Text tokenization using a Hugging Face ``tokenizers`` file."""

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from caregap.errors import InputError
from caregap.llm.word_memo import WordCache, find_word_ends
from caregap.llm.workers import flatten
from caregap.sources.files import Folder

ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 8192


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to executors. A path without a scheme is local to the driver."""
    folder, name = os.path.split(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    return spark.sparkContext.broadcast(Folder(spark, folder).read_bytes(name))


def configure_task_threads() -> int:
    """Default the tokenizer's thread count to ``spark.task.cpus`` and return that value."""
    num_threads = TaskContext.get().cpus()
    os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", str(num_threads > 1).lower())
    return num_threads


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode each UTF-8 word as packed 32-bit token ids, in multithreaded batches."""
    texts = [word.decode(errors="replace") for word in words]
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
        )
    ]


class TextEncoder:
    """Encodes texts exactly as the tokenizer would, treating special tokens as ordinary text.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation after it,
    so texts are encoded word by word through a cache. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: bytes):
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        preserves_word_boundaries = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._breaks = (
            (b" \n\t", b".,:;!?") if preserves_word_boundaries else (b"", b"")
        )
        self._memo = WordCache(
            lambda words: encode_words(tokenizer, words), megabytes=160
        )

    def stream(
        self, texts: pa.LargeBinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and each text's id count."""
        data, bounds = flatten(
            self._memo.apply(texts, find_word_ends(texts, *self._breaks))
        )
        bounds = bounds // ID_DTYPE.itemsize
        return np.insert(data.view(ID_DTYPE), bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the per-process encoder for a tokenizer file, reusing its word cache across tasks."""
    configure_task_threads()
    return TextEncoder(definition)
