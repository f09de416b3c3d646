"""Byte-level BPE encoding and decoding of whole documents, using a given vocabulary of token ranks."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.llm import pre_tokens
from seedline.llm.arrays import to_list_array, map_texts, counts_to_offsets
from seedline.llm.corpus import select_texts
from seedline.llm.rank_queue import MergeTable

# Text a task encodes at a time, using about 100 MB of memory. Each distinct pre-token is merged once per chunk.
ENCODING_CHUNK_BYTES = 4 << 20


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len(tokens_by_id) < len(ranks) or min(tokens_by_id) < 0:
            raise ValueError("Ranks must be distinct and not negative.")
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._merges = MergeTable(ranks)
        self._classes = pre_tokens.build_character_class_table()

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_chunk(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. A pre-token that is already in the vocabulary maps directly to its id."""
        pieces, piece_offsets = pre_tokens.split(texts, self._classes)
        pieces = pieces.dictionary_encode()
        exact_match_ids = pc.index_in(pieces.dictionary, self._tokens)
        singleton_lists = to_list_array(
            np.arange(len(exact_match_ids) + 1), exact_match_ids
        )
        ids = pc.if_else(
            exact_match_ids.is_valid(),
            singleton_lists,
            self._merges.merge(pieces.dictionary),
        ).take(pieces.indices)
        return to_list_array(ids.offsets.to_numpy()[piece_offsets], ids.values)

    def decode_chunk(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(
                counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), tokens
            ),
            b"",
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row, without truncation or a shuffle.

    If ``decoded`` is true, add a ``decoded`` column with the round-tripped bytes, computed in the same pass.
    Special token strings are encoded as ordinary text. Null and empty texts produce no ids. Rows are
    encoded independently, so duplicate rows and null document ids are preserved and empty input gives an
    empty result. Other columns are ignored.
    """
    texts_df = select_texts(docs, id_col, text_col)
    if not decoded:
        return map_texts(
            texts_df,
            lambda chunk: [vocabulary.encode_chunk(chunk)],
            "ids array<int>",
            ENCODING_CHUNK_BYTES,
        )

    def encode_and_decode(chunk: pa.StringArray) -> list[pa.Array]:
        ids = vocabulary.encode_chunk(chunk)
        return [ids, vocabulary.decode_chunk(ids)]

    return map_texts(
        texts_df,
        encode_and_decode,
        "ids array<int>, decoded binary",
        ENCODING_CHUNK_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes, which may not be valid UTF-8 if the list was truncated.

    A null or empty list decodes to empty bytes; a list containing a null or unknown id decodes to null.
    """

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode_chunk(id_lists)

    return decoded(ids)
