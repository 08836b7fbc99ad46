"""Encode text as SentencePiece ids with byte spans, and decode ids to text. Neither step requires a shuffle."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lanecost.errors import ConfigurationError
from lanecost.llm.columns import pack, unpack, to_utf8_bytes
from lanecost.llm.execution import batch_udf, use_small_batches
from lanecost.llm.tokenization.model_file import (
    NormalizationRules,
    normalization_rules,
    without_normalization,
)
from lanecost.llm.tokenization.normalizer import Normalizer
from lanecost.llm.words import list_array

_ARRAYS = dict.fromkeys(("ids", "starts", "ends"), "array<int>")


def model_path(name: str) -> str:
    """Return the path of the named model file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_pieces(
    df: DataFrame,
    model_file: str,
    *,
    text_column: str = "text",
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the text and add or replace the ``ids``, ``starts`` and ``ends`` array columns.

    Token ``i`` covers bytes ``starts[i]:ends[i]`` of the original UTF-8 text, before normalisation.
    If one character produces several tokens, the last gets its span and the others get empty spans.
    BOS and EOS tokens also have empty spans. Each row is encoded independently and in full, and null
    text is treated as empty. ``model_file`` is read on the driver.
    ``round_trip`` also adds ``decoded``, as ``decode_pieces`` does, without sending the ids to a second worker.
    """
    spark = df.sparkSession
    model = Path(model_file).read_bytes()
    use_small_batches(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    rules = normalization_rules(model)
    output_fields = _ARRAYS | ({"decoded": "string"} if round_trip else {})

    @batch_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_fields.items())
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(broadcast_model.value, rules, add_begin, add_end)
        decoder = (
            SentencePieceProcessor(model_proto=broadcast_model.value)
            if round_trip
            else None
        )
        for texts in batches:
            arrays = [
                list_array(column, np.int32)
                for column in zip(*map(encoder.encode, texts.to_pylist()))
            ]
            decoded = [_decode_all(decoder, arrays[0])] if round_trip else []
            yield pa.StructArray.from_arrays([*arrays, *decoded], list(output_fields))

    encoded_df = pack(df, encode(to_utf8_bytes(text_column)).alias("pieces"))
    return unpack(encoded_df, **{name: col("pieces")[name] for name in output_fields})


def decode_pieces(
    df: DataFrame, model_file: str, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids and add or replace the ``decoded`` column. BOS and EOS tokens produce no text.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    use_small_batches(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    @batch_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        return (_decode_all(processor, id_lists) for id_lists in batches)

    return df.withColumn("decoded", decode(col(ids_column).cast("array<int>")))


class SpanEncoder:
    """Normalises and tokenizes text, mapping each token back to its byte span in the source."""

    def __init__(
        self, model: bytes, rules: NormalizationRules, add_begin: bool, add_end: bool
    ):
        self._normalizer = Normalizer(rules)
        self._segmenter = SentencePieceProcessor(
            model_proto=without_normalization(model)
        )
        self._markers = {"add_bos": add_begin, "add_eos": add_end}
        ids = list(range(self._segmenter.get_piece_size()))
        self._widths = np.array(
            [len(piece.encode()) for piece in self._segmenter.id_to_piece(ids)]
        )
        self._widths[self._segmenter.is_byte(ids)] = 1
        self._widths[self._segmenter.is_control(ids)] = 0

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, origins = self._normalizer.normalize(source)
        ids = self._segmenter.encode_as_numpy(text, **self._markers)
        widths = self._widths[ids]
        if self._segmenter.unk_id() in ids:
            # An unknown token's width is the byte length of the text it replaces.
            widths[widths > 0] = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(text.decode())
            ]
        ends = widths.cumsum()
        return ids, origins[ends - widths], origins[ends]


def _decode_all(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    return pa.array([_decode(processor, ids.values) for ids in id_lists], pa.string())


def _decode(processor: SentencePieceProcessor, ids: pa.Array | None) -> str | None:
    if ids is None or ids.null_count:
        return None
    values = ids.to_numpy()
    return (
        processor.decode(values)
        if ((values >= 0) & (values < processor.get_piece_size())).all()
        else None
    )
