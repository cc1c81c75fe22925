"""SentencePiece tokenization with seeded BPE-dropout and lossless decoding."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    make_valid_utf8,
    substring,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tabspark import storage
from tabspark.functions.sql import quote
from tabspark.llm.batches import to_struct_array, make_arrow_udf
from tabspark.llm.columns import let, clean_text
from tabspark.llm.merge_dropout import Vocabulary
from tabspark.operators.columns import unique_column_name

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_TYPE = pa.struct(
    [("token_ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())]
)

# Detects unsupported models: one that is not plain BPE, or that normalises text, tokenizes this differently from us.
_PROBE_TEXT = " The  quick brown ﬁsh\tjumped, unbelievably, over 12 Ｃafé́s.\n"


class PieceTokenizer:
    """Tokenizer for a pretrained SentencePiece BPE model, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    To be lossless, the model must use byte fallback and must not normalise text. It can be stored on any file system
    that Spark can read. Its lookup tables are broadcast and take a few megabytes regardless of corpus size.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        if not (model_path or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                f"give a model_path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        path = model_path or f"file://{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        model = SentencePieceProcessor(model_proto=storage.read_bytes(spark, str(path)))
        vocabulary = Vocabulary(model)
        if vocabulary.encode(
            pa.array([f" {_PROBE_TEXT}"]), pa.array([0]), 0.0
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(f"{path} is not a BPE model that leaves text as it is")
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        dropout: float = 0.1,
        seed: int = 0,
    ) -> DataFrame:
        """Add ``token_ids`` and a ``round_trip`` flag indicating whether they decode to exactly the original text.

        Each candidate merge is skipped with probability ``dropout``.
        The random draws depend only on the seed, the row's key and the position in the text. A retried task therefore
        produces the same ids, copies under other keys are segmented differently, and each epoch can use a new seed to
        get a new segmentation.

        Null and empty texts yield no ids, and long texts are not truncated. Duplicate rows get identical ids, and null
        is a valid key. A literal U+2581 (SentencePiece's space marker) is encoded as bytes so that it survives decoding.
        Empty input yields empty output, and existing columns with the output names are overwritten.
        """
        if not 0 <= dropout <= 1:
            raise ValueError(f"dropout must be from 0 to 1, not {dropout}")
        vocab_broadcast = self._vocabulary
        temp_col = unique_column_name(docs, "encoded")

        def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
            pieces = vocab_broadcast.value.encode(texts, keys, dropout)
            is_lossless = pc.equal(
                vocab_broadcast.value.decode(pieces), texts.cast(pa.large_binary())
            )
            return to_struct_array(token_ids=pieces, round_trip=is_lossless)

        prefixed_text = let(
            clean_text(text),
            lambda col: when(col == "", col).otherwise(concat(lit(" "), col)),
        )
        row_seed = xxhash64(lit(seed), F.col(quote(key)).cast("string"))
        encoded_df = docs.withColumn(
            temp_col,
            make_arrow_udf(docs.sparkSession, encode_batch, _ENCODED_TYPE, 2**18)(
                prefixed_text, row_seed
            ),
        )
        return encoded_df.withColumns(
            {field.name: F.col(temp_col)[field.name] for field in _ENCODED_TYPE}
        ).drop(temp_col)

    def decode(self, docs: DataFrame, token_ids: str = "token_ids") -> DataFrame:
        """Add a ``decoded_text`` column. Any segmentation of a text decodes to the same string.

        A null or empty list yields an empty string, and control pieces produce no output. Invalid UTF-8 bytes are
        replaced with U+FFFD. An out-of-vocabulary id raises an error.
        """
        vocab_broadcast = self._vocabulary
        temp_col = unique_column_name(docs, "spelling")
        decode_udf = make_arrow_udf(
            docs.sparkSession,
            lambda pieces: vocab_broadcast.value.decode(pieces),
            pa.binary(),
        )
        decoded_df = docs.withColumn(temp_col, decode_udf(F.col(quote(token_ids))))
        return decoded_df.withColumn(
            "decoded_text", _strip_leading_space(F.col(temp_col))
        ).drop(temp_col)


def _strip_leading_space(decoded_bytes: Column) -> Column:
    start = when(substring(decoded_bytes, 1, 1) == lit(b" "), 2).otherwise(1)
    return make_valid_utf8(
        substring(decoded_bytes, start, length(decoded_bytes)).cast("string")
    )
