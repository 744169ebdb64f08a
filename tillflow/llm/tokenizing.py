"""BPE encoding and decoding of a corpus, using a finite-state transducer (FST) lexicon as a cache.

Spark counts word frequencies across the corpus. The most frequent words are BPE-encoded once and compiled, with their
token ids, into a minimal acyclic FST, which is distributed to every executor and memory-mapped. Tasks look words up
in the FST and run BPE merges only on cache misses, so the lexicon affects performance but never the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from tillflow.llm.batches import Ragged, iter_slice_bounds, split_batches, encode_utf8
from tillflow.llm.bpe import WORD_PATTERN, Vocabulary
from tillflow.llm.documents import text_or_empty
from tillflow.llm.transducer import Transducer, compile_transducer
from tillflow.storage import get_shared_folder

MAX_LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_LENGTH = 48
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Codec:
    """Tokenizer state shared with tasks: the broadcast ``Vocabulary`` fields and the lexicon's ``SparkFiles`` name."""

    vocabulary: Broadcast
    lexicon_name: str


def find_frequent_words(documents_df: DataFrame, max_words: int) -> DataFrame:
    """Return (word, count) for the top ``max_words`` short words that occur more than once, breaking ties by word."""
    word = explode(regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0))
    short_words_df = documents_df.select(word.alias("word")).filter(
        octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    return (
        short_words_df.groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )


def build_codec(
    documents_df: DataFrame,
    tokenizer_file: str,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> Codec:
    """Build a codec with a lexicon compiled from the corpus. It can also encode any other text, just more slowly.

    At most ``max_lexicon_words`` words of up to MAX_LEXICON_WORD_LENGTH bytes are collected to the driver. The lexicon
    file (a few megabytes) is left in the shared folder because executors that start later fetch it from there.
    """
    spark = documents_df.sparkSession
    vocabulary = Vocabulary.read(tokenizer_file)
    words = (
        find_frequent_words(documents_df, max_lexicon_words)
        .toArrow()["word"]
        .to_pylist()
    )
    lexicon_name = f"lexicon-{uuid4().hex}.fst"
    lexicon_file = get_shared_folder(spark) / lexicon_name
    lexicon_file.write_bytes(
        compile_transducer({word: vocabulary.merge(word) for word in words}).tobytes()
    )
    spark.sparkContext.addFile(lexicon_file.path)
    return Codec(spark.sparkContext.broadcast(tuple(vocabulary)), lexicon_name)


def encode_documents(
    documents_df: DataFrame, codec: Codec, with_decoded: bool = False
) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids) for each row, without a shuffle. Ids are packed as little-endian uint32.

    The ids match those of the tokenizers library without added special tokens, truncation or padding.
    ``with_decoded`` adds the ``decoded`` column of ``decode_tokens`` in the same pass.

    Null or blank text produces no tokens, and texts and words are never truncated. Null document ids pass through,
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*codec.vocabulary.value)
        lexicon = Transducer.mapped(SparkFiles.get(codec.lexicon_name))
        tokens = pa.array(vocabulary.tokens)
        for batch in split_batches(batches):
            ids = _encode(batch["text"].to_pylist(), vocabulary, lexicon)
            packed_ids = pa.array(
                [doc_tokens.tobytes() for doc_tokens in ids.parts()], pa.binary()
            )
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.sizes(),
                    "token_ids": packed_ids,
                }
            )
            yield (
                encoded.append_column("decoded", _decode(ids, tokens))
                if with_decoded
                else encoded
            )

    text_df = documents_df.select("doc_id", text_or_empty().alias("text"))
    schema = (
        StructType([text_df.schema["doc_id"]])
        .add("n_tokens", LongType())
        .add("token_ids", BinaryType())
    )
    return text_df.mapInArrow(
        encode_batches, schema.add("decoded", StringType()) if with_decoded else schema
    )


def decode_tokens(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add or replace ``decoded``: the tokens for ``token_ids``, joined with spaces as in the tokenizers library.

    Special tokens are included. Null ``token_ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """

    @arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        tokens = pa.array(Vocabulary(*codec.vocabulary.value).tokens)
        slices = (
            _unpack_token_ids(packed_ids[bounds])
            for bounds in iter_slice_bounds(packed_ids)
        )
        return pa.chunked_array(
            [_decode(ids, tokens) for ids in slices], pa.string()
        ).combine_chunks()

    return encoded_df.withColumn("decoded", decode("token_ids"))


def _encode(texts: list[str], vocabulary: Vocabulary, lexicon: Transducer) -> Ragged:
    words = pa.array(map(vocabulary.words, texts), pa.large_list(pa.large_string()))
    dict_encoded = words.values.dictionary_encode()
    is_cached, cached_ids = lexicon.look_up(dict_encoded.dictionary)
    uncached_ids = [
        vocabulary.merge(word)
        for word in dict_encoded.dictionary.filter(pa.array(~is_cached)).to_pylist()
    ]

    # Append the token ids of the cache misses as extra entries after the lexicon results.
    values = np.concatenate(
        (cached_ids.values, np.fromiter(chain.from_iterable(uncached_ids), np.int32))
    ).astype(ID_TYPE)
    entries = Ragged.of_sizes(
        values,
        np.concatenate(
            (cached_ids.sizes(), np.fromiter(map(len, uncached_ids), np.int64))
        ),
    )
    entry_indices = np.where(
        is_cached, np.arange(len(is_cached)), len(is_cached) + np.cumsum(~is_cached) - 1
    )
    ids = entries.take(entry_indices[dict_encoded.indices.to_numpy()])
    return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])


def _unpack_token_ids(packed_ids: pa.Array) -> Ragged:
    id_bytes = encode_utf8(packed_ids, ending=b"")
    return Ragged(id_bytes.values.view(ID_TYPE), id_bytes.offsets // ID_TYPE.itemsize)


def _decode(ids: Ragged, tokens: pa.Array) -> pa.Array:
    decoded_tokens = tokens.take(pa.array(ids.values, mask=ids.values >= len(tokens)))
    skipped_indices = (
        pc.indices_nonzero(decoded_tokens.is_null()).to_numpy().astype(np.int64)
    )
    offsets = ids.offsets - skipped_indices.searchsorted(ids.offsets)
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, decoded_tokens.drop_null()), " "
    )
