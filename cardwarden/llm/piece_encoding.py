"""SentencePiece encoding and decoding of a corpus. Token ids match those of the ``sentencepiece`` library.

Words are segmented with the relational lattice. Joining every word in the corpus to its token ids would shuffle the
corpus several times over, so frequent words are segmented once and broadcast as a size-bounded lexicon. Only rare
words go through the lattice per occurrence. They are joined back to the rest of their document, by then compressed to
one or two bytes per word, in a single shuffle keyed by document, so frequent words cannot cause skew.
"""

from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    log2,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from cardwarden.llm.arrays import (
    flatten_lists,
    decode_varints,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    encode_varints,
)
from cardwarden.llm.piece_lattice import build_piece_table, segment
from cardwarden.llm.piece_model import PieceModel
from cardwarden.llm.piece_words import WordCutter
from cardwarden.llm.texts import (
    byte_lengths,
    hash_strings,
    map_chunks,
    apply_text_kernel,
    slice_by_size,
    string_array,
    to_utf8_buffer,
)
from cardwarden.operators.joins import choose_partition_count
from cardwarden.storage.scratch import materialize, tidy

# Lattice segmentation is quadratic in word length. Longer words use direct BPE merging, which gives the same result.
MAX_LATTICE_BYTES = 256

# Placeholder for the next rare word in a partially encoded document. Any other value is a lexicon index.
RARE_WORD_INDEX = 0

CHUNK_TOKENS = 1 << 18


class Lexicon(NamedTuple):
    """Frequent ``words`` and their token ``ids``, by descending frequency after an empty entry, with a hash index."""

    words: pa.Array
    ids: pa.ListArray
    sorted_hashes: np.ndarray
    by_hash: np.ndarray

    def places(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return the lexicon index of each word, or ``RARE_WORD_INDEX`` if it is not in the lexicon."""
        hash_positions = np.searchsorted(
            self.sorted_hashes, hash_strings(words.dictionary)
        )
        indices = self.by_hash.take(hash_positions, mode="clip")
        is_known = np.asarray(pc.equal(self.words.take(indices), words.dictionary))
        return np.where(is_known, indices, RARE_WORD_INDEX)[words.indices.to_numpy()]


def encode(
    docs: DataFrame,
    model: PieceModel,
    lexicon_words: int = 2_000_000,
    verify: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for each input row, without BOS or EOS tokens.

    Null or empty text yields no tokens. Rows with a null or duplicate id are encoded normally, and other columns are
    ignored. To keep ``decode`` lossless, a literal U+2581 is encoded as bytes, whereas ``sentencepiece`` treats it as
    a space. With ``verify``, the ids are decoded and ``round_trip`` reports whether the result matches the text's hash.

    Texts are never truncated, rank ties merge leftmost first, and empty input produces empty output. At most
    ``lexicon_words`` words are collected and broadcast. This limit affects performance only, never the result.
    """
    spark = docs.sparkSession
    pieces = materialize(build_piece_table(spark, model))
    cutter = WordCutter.of(model)
    lexicon = spark.sparkContext.broadcast(
        tuple(_build_lexicon(docs, model, cutter, pieces, lexicon_words))
    )
    partially_encoded = docs.select(
        "doc_id",
        coalesce("doc_id", lit(0)).alias("owner"),
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        apply_text_kernel(
            partial(_encode_with_lexicon, model, cutter, lexicon), "array<binary>"
        ).alias("draft"),
    )

    # Both sides of the join read the same column, so Spark encodes and shuffles the corpus only once.
    join_keys = ["owner", "text_hash"]
    partially_encoded = partially_encoded.repartition(
        choose_partition_count(docs), *join_keys
    )
    rare_words = partially_encoded.selectExpr(
        "doc_id",
        *join_keys,
        "posexplode(slice(draft, 2, size(draft))) AS (place, word)",
    )
    rare_words = segment(
        rare_words.withColumn("word", col("word").cast("string")),
        [*join_keys, "doc_id", "place"],
        pieces,
        model,
    )
    ordered_rare_ids = sort_array(collect_set(struct("place", "ids")))["ids"].alias(
        "rare_ids"
    )
    joined = partially_encoded.join(
        rare_words.groupBy(*join_keys).agg(ordered_rare_ids).hint("shuffle_hash"),
        join_keys,
        "left",
    )
    assemble_udf = arrow_udf(
        lambda packed_indices, rare_ids: _assemble_token_ids(
            lexicon, packed_indices, rare_ids
        ),
        "array<int>",
    )
    token_ids = assemble_udf(col("draft")[0], "rare_ids")
    round_trip = xxhash64(_decode_token_ids(token_ids, model)) == col("text_hash")
    return joined.select(
        "doc_id",
        token_ids.alias("token_ids"),
        *[round_trip.alias("round_trip")] * verify,
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column with that name.

    A null or empty list decodes to an empty string. Null, special and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    return rows.withColumn("text", _decode_token_ids(col("token_ids"), model))


def _decode_token_ids(token_ids: Column, model: PieceModel) -> Column:
    surfaces = pa.concat_arrays([model.surfaces, pa.array([b""])])

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for chunk in slice_by_size(np.diff(flatten_lists(id_lists)[1]), CHUNK_TOKENS):
            ids, offsets = flatten_lists(id_lists[chunk])
            ids = ids.fill_null(-1).to_numpy()
            data, byte_offsets = to_utf8_buffer(
                surfaces.take(
                    np.where((0 <= ids) & (ids < len(surfaces)), ids, len(surfaces) - 1)
                )
            )
            decoded = string_array(data, byte_offsets[offsets]).view(pa.binary())
            texts.append(
                pc.if_else(
                    pc.starts_with(decoded, " "),
                    pc.binary_replace_slice(decoded, 0, 1, ""),
                    decoded,
                )
            )
        return pa.concat_arrays(texts)

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(token_ids).cast("string"))


def _build_lexicon(
    docs: DataFrame,
    model: PieceModel,
    cutter: WordCutter,
    pieces: DataFrame,
    max_words: int,
) -> Lexicon:
    """Count all words and segment those in the highest frequency buckets that fit within ``max_words``."""
    with tidy(docs.sparkSession):
        word_counts = map_chunks(
            docs.select("text"), partial(_count_words, cutter), "word string, uses long"
        )
        word_buckets = word_counts.groupBy("word").agg(
            floor(log2(F.sum("uses"))).cast("byte").alias("frequency")
        )
        word_buckets = materialize(
            word_buckets.where(
                f"frequency > 0 AND octet_length(word) <= {MAX_LATTICE_BYTES}"
            )
        )
        bucket_sizes = sorted(
            word_buckets.groupBy("frequency").count().collect(), reverse=True
        )
        cumulative_sizes = accumulate(size for _, size in bucket_sizes)
        top_buckets = [
            bucket
            for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
            if total <= max_words
        ]
        frequent_words = word_buckets.where(
            col("frequency").isin(top_buckets)
        ).repartition(choose_partition_count(docs), "word")
        table = (
            segment(frequent_words, ["word", "frequency"], pieces, model)
            .toArrow()
            .sort_by([("frequency", "descending")])
        )
    words, ids = (
        pa.concat_arrays(
            [pa.array([placeholder], table[name].type), *table[name].chunks]
        )
        for name, placeholder in (("word", ""), ("ids", []))
    )
    hashes = hash_strings(words)
    return Lexicon(words, ids, np.sort(hashes), np.argsort(hashes).astype(np.int32))


def _count_words(cutter: WordCutter, rows: pa.RecordBatch) -> dict:
    words, _ = cutter.split(rows["text"])
    return {"word": words.dictionary, "uses": np.bincount(words.indices.to_numpy())}


def _encode_with_lexicon(
    model: PieceModel, cutter: WordCutter, lexicon: Broadcast, texts: pa.Array
) -> pa.Array:
    """Partially encode each text as a list: its varint-packed lexicon indices, followed by its rare words.

    Token ids of words over ``MAX_LATTICE_BYTES`` are stored inline, as indices past the end of the lexicon.
    """
    lookup = Lexicon(*lexicon.value)
    words, offsets = cutter.split(texts)
    indices = lookup.places(words)
    is_oversized = (byte_lengths(words.dictionary) > MAX_LATTICE_BYTES)[words.indices]
    rare_positions = np.flatnonzero((indices == RARE_WORD_INDEX) & ~is_oversized)
    rare_words = words.take(rare_positions).dictionary_decode()
    rare_offsets = np.searchsorted(rare_positions, offsets)
    if len(oversized_positions := np.flatnonzero(is_oversized)):
        ids, id_offsets = flatten_lists(
            pa.array(
                [
                    model.encode_word(word)
                    for word in words.take(oversized_positions).to_pylist()
                ]
            )
        )
        lengths = np.ones(len(indices), np.int64)
        lengths[oversized_positions] = np.diff(id_offsets)
        indices = np.repeat(indices, lengths)
        expanded_offsets = lengths_to_offsets(lengths)
        indices[
            concat_ranges(
                expanded_offsets[oversized_positions], lengths[oversized_positions]
            )
        ] = (len(lookup.words) + ids.to_numpy())
        offsets = expanded_offsets[offsets]
    data, byte_offsets = encode_varints(indices)
    parts = pa.concat_arrays(
        [rare_words, string_array(data, byte_offsets[offsets])]
    ).view(pa.binary())
    order = np.insert(
        np.arange(len(rare_positions)),
        rare_offsets[:-1],
        len(rare_positions) + np.arange(len(texts)),
    )
    return list_array(parts.take(order), rare_offsets + np.arange(len(offsets)))


def _assemble_token_ids(
    lexicon: Broadcast, packed_indices: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Expand packed lexicon indices into token ids, filling rare-word placeholders from ``rare_ids`` in order."""
    lexicon_ids, lexicon_offsets = flatten_lists(Lexicon(*lexicon.value).ids)
    lexicon_ids = np.append(lexicon_ids, np.int32(0))
    lexicon_size = len(lexicon_offsets) - 1
    parts = []
    for chunk in slice_by_size(byte_lengths(packed_indices), CHUNK_TOKENS):
        data, doc_offsets = to_utf8_buffer(packed_indices[chunk])
        indices, byte_offsets = decode_varints(np.frombuffer(data, np.uint8))
        rare_positions = np.flatnonzero(indices == RARE_WORD_INDEX)
        inline_positions = np.flatnonzero(indices >= lexicon_size)
        flat_rare_ids, rare_offsets = flatten_lists(rare_ids[chunk].flatten())

        starts = lexicon_offsets.take(indices, mode="clip")
        lengths = lexicon_offsets.take(indices + 1, mode="clip") - starts
        lengths[rare_positions], lengths[inline_positions] = np.diff(rare_offsets), 1
        ids = lexicon_ids.take(concat_ranges(starts, lengths), mode="clip")
        offsets = lengths_to_offsets(lengths)
        (
            ids[concat_ranges(offsets[rare_positions], lengths[rare_positions])],
            ids[offsets[inline_positions]],
        ) = (flat_rare_ids, indices[inline_positions] - lexicon_size)
        parts.append(
            list_array(ids, offsets[np.searchsorted(byte_offsets, doc_offsets)])
        )
    return pa.concat_arrays(parts)
